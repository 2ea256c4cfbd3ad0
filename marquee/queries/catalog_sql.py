"""DuckDB reference SQL for the read endpoint queries."""

from marquee.queries.common_sql import MOVIE_DETAILS, USER_DETAILS

LOOKUP_USERS = f"""
    SELECT DISTINCT seq, user_id, {USER_DETAILS}
    FROM read_requests JOIN users USING (user_id)
    WHERE endpoint = 'user'
"""

LOOKUP_MOVIES = f"""
    SELECT seq, movie_id, {MOVIE_DETAILS}
    FROM (SELECT DISTINCT seq, movie_id FROM read_requests WHERE endpoint = 'movie')
    JOIN movies USING (movie_id)
"""

LIST_USERS = f"""
    SELECT row_number() OVER (ORDER BY user_id) AS rank, user_id, {USER_DETAILS} FROM users
"""

CATALOG_PAGES = f"""
    WITH calls AS (
        SELECT DISTINCT seq, genre AS wanted, coalesce(page_offset, 0)::BIGINT AS skipped,
               coalesce(page_limit, 20) AS size
        FROM read_requests WHERE endpoint = 'catalog'
    ),
    pages AS (
        SELECT seq, movie_id,
               row_number() OVER (PARTITION BY seq ORDER BY imdb_rating DESC NULLS FIRST, movie_id)
                   AS rank
        FROM calls JOIN movies ON coalesce(wanted, '') = '' OR wanted = genre
        WHERE skipped >= 0
        QUALIFY rank > skipped AND rank <= skipped + size
    )
    SELECT seq, rank, movie_id, {MOVIE_DETAILS} FROM pages JOIN movies USING (movie_id)
"""

WATCH_HISTORY = f"""
    SELECT user_id, (row_number() OVER newest)::INT AS rank, movie_id, {MOVIE_DETAILS}, watched_at
    FROM watched_movies JOIN movies USING (movie_id)
    WINDOW newest AS (PARTITION BY user_id ORDER BY watched_at DESC NULLS FIRST, movie_id)
"""

RATING_HISTORY = """
    SELECT user_id, (row_number() OVER newest)::INT AS rank, movie_id,
           rating, liked, rated_at, title, genre
    FROM ratings JOIN movies USING (movie_id)
    WINDOW newest AS (PARTITION BY user_id ORDER BY rated_at DESC NULLS FIRST, movie_id)
"""

REQUESTED_WATCH_HISTORIES = f"""
    SELECT * FROM ({WATCH_HISTORY})
    WHERE user_id IN (SELECT user_id FROM read_requests WHERE endpoint = 'watched')
"""

REQUESTED_RATING_HISTORIES = f"""
    SELECT * FROM ({RATING_HISTORY})
    WHERE user_id IN (SELECT user_id FROM read_requests WHERE endpoint = 'ratings')
"""
