"""DuckDB reference SQL for the warehouse queries."""

from marquee.queries.common_sql import (
    MARTS,
    MATRIX_MART,
    MOVIE_MART,
    PAIRS,
    RATINGS_MART,
    USER_MART,
)

_TABLES = {name: name for name in ("users", "movies", "watched_movies", "ratings")}
_MARTS = {
    "mart_users": "user_mart",
    "mart_movies": "movie_mart",
    "mart_ratings_aggregated": "ratings_mart",
    "mart_user_movie_matrix": "matrix_mart",
}
_MODEL_TABLES = {
    "user_factors": "(SELECT DISTINCT user_id FROM pairs WHERE interaction_score IS NOT NULL)",
    "movie_factors": "(SELECT DISTINCT movie_id FROM pairs WHERE interaction_score IS NOT NULL)",
    "training_runs": "(SELECT DISTINCT 1 FROM pairs WHERE interaction_score IS NOT NULL)",
}


def _row_counts_sql(**layers: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {relation}"
        for layer, tables in layers.items()
        for name, relation in tables.items()
    )


def _mask_column_sql(column: str) -> str:
    masked = f"left({column}, 1) || repeat('*', length({column}) - 1)"
    return f"CASE length({column}) WHEN 0 THEN '' WHEN 1 THEN '***' ELSE {masked} END AS {column}"


DAILY_REFRESH = f"WITH {MARTS} {_row_counts_sql(raw=_TABLES, analytics=_MARTS, model=_MODEL_TABLES)}"

TABLE_CENSUS = f"""
    WITH {MARTS}
    SELECT *, row_count > 0 AS has_rows
    FROM ({_row_counts_sql(source=_TABLES, raw=_TABLES, analytics=_MARTS)})
"""

LOAD_RAW_USERS = f"""
    SELECT user_id, username, if(email = '', '', left(sha256(email), 16)) AS email,
           {_mask_column_sql("first_name")}, {_mask_column_sql("last_name")},
           city, state, country, age, date_trunc('second', created_at) AS created_at
    FROM users
"""

LOAD_RAW_MOVIES = """
    SELECT * REPLACE (
        imdb_rating::DOUBLE AS imdb_rating, date_trunc('second', created_at) AS created_at
    )
    FROM movies
"""

LOAD_RAW_WATCHED_MOVIES = """
    SELECT * REPLACE (date_trunc('second', watched_at) AS watched_at) FROM watched_movies
"""

LOAD_RAW_RATINGS = """
    SELECT * REPLACE (
        rating::DOUBLE AS rating, liked::INT AS liked, date_trunc('second', rated_at) AS rated_at
    )
    FROM ratings
"""

STG_USERS = f"SELECT * EXCLUDE (email, first_name, last_name) FROM ({LOAD_RAW_USERS})"
STG_MOVIES = f"{LOAD_RAW_MOVIES} WHERE movie_id IS NOT NULL"
STG_WATCHED_MOVIES = (
    f"{LOAD_RAW_WATCHED_MOVIES} WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"
)
STG_RATINGS = f"{LOAD_RAW_RATINGS} WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"

BUILD_ANALYTICS_LAYER = f"""
    WITH {MARTS}
    SELECT 'stg_users' AS relation_name, 'view' AS kind, count(*) AS row_count, 7 AS column_count
    FROM users
    UNION ALL SELECT 'stg_movies', 'view', count(*), 9 FROM movies
    UNION ALL SELECT 'stg_watched_movies', 'view', count(*), 4 FROM watched_movies
    UNION ALL SELECT 'stg_ratings', 'view', count(*), 6 FROM ratings
    UNION ALL SELECT 'mart_users', 'table', count(*), 10 FROM user_mart
    UNION ALL SELECT 'mart_movies', 'table', count(*), 11 FROM movie_mart
    UNION ALL SELECT 'mart_ratings_aggregated', 'table', count(*), 7 FROM ratings_mart
    UNION ALL SELECT 'mart_user_movie_matrix', 'table', count(*), 8 FROM matrix_mart
"""

MART_USERS = f"WITH {USER_MART} SELECT * FROM user_mart"
MART_MOVIES = f"WITH {MOVIE_MART} SELECT * FROM movie_mart"
MART_RATINGS_AGGREGATED = f"WITH {RATINGS_MART} SELECT * FROM ratings_mart"
MART_USER_MOVIE_MATRIX = f"WITH {MATRIX_MART} SELECT * FROM matrix_mart"

WATCHED_INTERACTIONS = f"""
    {MART_USER_MOVIE_MATRIX} SEMI JOIN watched_movies USING (user_id, movie_id)
"""

RATED_NOT_WATCHED = f"""
    {MART_USER_MOVIE_MATRIX} ANTI JOIN watched_movies USING (user_id, movie_id)
"""

MARTS_WITH_ZERO_FILL = f"""
    WITH {USER_MART}, {MOVIE_MART}
    SELECT 'mart_users' AS mart, user_id AS id, greatest(total_movies_watched, 1) AS total_watches,
           greatest(m.total_ratings, 1) AS total_ratings,
           if(m.total_ratings = 0, 0, m.average_rating) AS average_rating
    FROM user_mart m
    UNION ALL
    SELECT 'mart_movies', movie_id, greatest(total_watches, 1), greatest(total_ratings, 1),
           if(total_ratings = 0, 0, average_user_rating)
    FROM movie_mart
"""

GENRE_TASTE_BY_STATE = f"""
    WITH {PAIRS}
    SELECT state, genre, count(DISTINCT user_id) AS viewers,
           count(*) FILTER (watched = 1) AS watches, count(*) FILTER (liked = 1) AS likes,
           avg(interaction_score) AS avg_interaction
    FROM pairs JOIN users USING (user_id) JOIN movies USING (movie_id)
    GROUP BY state, genre
"""

ADHOC_SQL = f"""
    WITH {MOVIE_MART}
    SELECT genre, year(rated_at)::INT AS rated_year, month(rated_at)::INT AS rated_month,
           count(*) AS ratings, avg(rating) AS average_rating,
           avg(average_user_rating) AS usual_rating
    FROM ratings JOIN movie_mart USING (movie_id)
    GROUP BY ALL
"""
