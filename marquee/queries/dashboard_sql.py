"""DuckDB reference SQL for the dashboard queries."""

from marquee.queries.common_sql import (
    MARTS,
    MATRIX_MART,
    MOVIE_MART,
    RATINGS_MART,
    USER_MART,
)

MOVIES_BY_GENRE = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, genre NULLS LAST))::INT AS rank,
           genre, count(*) AS genre_count
    FROM movies GROUP BY genre QUALIFY rank <= 50
"""

USERS_BY_STATE = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, state NULLS LAST))::INT AS rank,
           state, count(*) AS user_count
    FROM users GROUP BY state QUALIFY rank <= 50
"""

_TITLE_RANKING_ORDER = "round(avg(average_user_rating), 9) DESC NULLS LAST, title"

AVERAGE_RATING_BY_TITLE = f"""
    WITH {MOVIE_MART}
    SELECT (row_number() OVER (ORDER BY {_TITLE_RANKING_ORDER}))::INT AS rank,
           title, avg(average_user_rating) AS avg_user_rating
    FROM movie_mart GROUP BY title QUALIFY rank <= 20
"""

INTERACTION_HEATMAP = f"""
    WITH {MATRIX_MART},
    shown AS (
        SELECT (row_number() OVER (ORDER BY username NULLS LAST, title NULLS LAST))::INT AS rank,
               username, title, avg(interaction_score) AS avg_interaction
        FROM matrix_mart GROUP BY username, title QUALIFY rank <= 100
    )
    SELECT *, (avg_interaction - min(avg_interaction) OVER ())
              / nullif(max(avg_interaction) OVER () - min(avg_interaction) OVER (), 0) AS normalized
    FROM shown
"""

AGGREGATED_RATINGS_BY_TITLE = f"""
    WITH {RATINGS_MART}
    SELECT (row_number() OVER (ORDER BY sum(total_ratings) DESC, title NULLS LAST))::INT AS rank,
           title, sum(total_ratings)::BIGINT AS sum_total_ratings,
           avg(average_rating) AS avg_rating_agg, avg(like_percentage) AS avg_like_percentage
    FROM ratings_mart GROUP BY title QUALIFY rank <= 100
"""

REFRESH_DASHBOARD = f"""
    SELECT 'heatmap' AS chart, rank, username AS label, title AS sublabel,
           avg_interaction AS metric_value
    FROM ({INTERACTION_HEATMAP})
    UNION ALL SELECT 'genres', rank, genre, NULL, genre_count FROM ({MOVIES_BY_GENRE})
    UNION ALL SELECT 'states', rank, state, NULL, user_count FROM ({USERS_BY_STATE})
    UNION ALL
    SELECT 'best_titles', rank, title, NULL, avg_user_rating FROM ({AVERAGE_RATING_BY_TITLE})
    UNION ALL
    SELECT 'rated_titles', rank, title, NULL, sum_total_ratings FROM ({AGGREGATED_RATINGS_BY_TITLE})
    UNION ALL
    SELECT 'watches', 1, NULL, NULL, count(*) FROM watched_movies JOIN movies USING (movie_id)
"""

HEADLINE_METRICS = f"""
    WITH {MARTS}
    SELECT (SELECT count(*) FROM user_mart) AS user_count,
           (SELECT avg(total_movies_watched) FROM user_mart) AS avg_movies_watched,
           (SELECT count(*) FROM movie_mart) AS genre_count,
           (SELECT coalesce(sum(total_watches), 0) FROM movie_mart)::BIGINT AS sum_total_watches,
           (SELECT avg(average_user_rating) FROM movie_mart) AS avg_user_rating,
           (SELECT avg(interaction_score) FROM matrix_mart) AS avg_interaction,
           (SELECT count(*) FROM ratings) AS sum_total_ratings,
           (SELECT avg(average_rating) FROM ratings_mart) AS avg_rating_agg,
           (SELECT avg(like_percentage) FROM ratings_mart) AS avg_like_percentage
"""

TOTAL_MOVIES_WATCHED = f"SELECT sum_total_watches FROM ({HEADLINE_METRICS})"
AVERAGE_MOVIES_WATCHED = f"SELECT avg_movies_watched FROM ({HEADLINE_METRICS})"

USER_METRICS_DRILLDOWN = f"""
    WITH {USER_MART}
    SELECT 3 AS depth, country, state, city,
           count(*) AS user_count, avg(total_movies_watched) AS avg_movies_watched
    FROM user_mart GROUP BY country, state, city
    UNION ALL
    SELECT 2, country, state, NULL, count(*), avg(total_movies_watched)
    FROM user_mart GROUP BY country, state
    UNION ALL
    SELECT 1, country, NULL, NULL, count(*), avg(total_movies_watched)
    FROM user_mart GROUP BY country
"""

MOVIE_METRICS_DRILLDOWN = f"""
    WITH {MOVIE_MART}
    SELECT genre, release_year, count(*) AS genre_count,
           sum(total_watches)::BIGINT AS sum_total_watches,
           avg(average_user_rating) AS avg_user_rating
    FROM movie_mart WHERE imdb_rating >= 7 GROUP BY genre, release_year
"""

CROSS_FILTER_BY_GENRE = f"""
    WITH {MOVIE_MART}
    SELECT genre,
           (row_number() OVER (PARTITION BY genre ORDER BY {_TITLE_RANKING_ORDER}))::INT AS rank,
           title, avg(average_user_rating) AS avg_user_rating,
           (sum(sum(total_watches)) OVER (PARTITION BY genre))::BIGINT AS sum_total_watches
    FROM movie_mart WHERE genre IS NOT NULL GROUP BY genre, title QUALIFY rank <= 20
"""

CROSS_FILTER_BY_TITLE = f"""
    WITH {MOVIE_MART}, {MATRIX_MART},
    picks AS (
        SELECT title FROM ratings JOIN movies USING (movie_id)
        GROUP BY title ORDER BY count(*) DESC, title LIMIT 100
    ),
    kept AS (SELECT * FROM movie_mart JOIN picks USING (title))
    SELECT title, 'heatmap' AS chart,
           (row_number() OVER (PARTITION BY title ORDER BY username NULLS LAST))::INT AS rank,
           username AS label, avg(interaction_score) AS metric_value
    FROM matrix_mart JOIN picks USING (title) GROUP BY title, username QUALIFY rank <= 100
    UNION ALL
    SELECT title, 'genres',
           (row_number() OVER (PARTITION BY title ORDER BY count(*) DESC, genre NULLS LAST))::INT
               AS rank,
           genre, count(*)
    FROM kept GROUP BY title, genre QUALIFY rank <= 50
    UNION ALL SELECT title, 'rating', 1, NULL, avg(average_user_rating) FROM kept GROUP BY title
    UNION ALL SELECT title, 'watches', 1, NULL, sum(total_watches) FROM kept GROUP BY title
"""

# Exact baselines for the two approximate queries.
EXACT_GENRE_AUDIENCE = """
    WITH seen AS (
        SELECT genre, user_id, unnest(['all', strftime(watched_at, '%Y-%m')]) AS period
        FROM watched_movies JOIN movies USING (movie_id) WHERE genre IS NOT NULL
    )
    SELECT genre, period, count(*) AS watches, count(DISTINCT user_id) AS viewers
    FROM seen WHERE period IS NOT NULL GROUP BY genre, period
"""

SORTED_ACTIVITY_BY_STATE = f"""
    WITH {USER_MART}
    SELECT state, list(total_movies_watched ORDER BY total_movies_watched) AS activity
    FROM user_mart GROUP BY state
"""
