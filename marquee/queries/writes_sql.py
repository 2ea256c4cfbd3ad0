"""DuckDB reference SQL for the write queries."""

from marquee.queries.common_sql import VALIDATED_REQUESTS, MERGED_FACTS, PAIRS, SIGNUPS

VALIDATE_REQUESTS = """
    WITH blamed AS (
        SELECT 'signup' AS feed, seq,
               CASE WHEN username IS NULL THEN 'username' WHEN email IS NULL THEN 'email'
                    WHEN first_name IS NULL THEN 'first_name'
                    WHEN last_name IS NULL THEN 'last_name'
                    WHEN city IS NULL THEN 'city' WHEN state IS NULL THEN 'state' END AS missing,
               CASE WHEN length(username) > 100 THEN 'username'
                    WHEN length(email) > 255 THEN 'email'
                    WHEN length(first_name) > 100 THEN 'first_name'
                    WHEN length(last_name) > 100 THEN 'last_name'
                    WHEN length(city) > 100 THEN 'city' WHEN length(state) > 2 THEN 'state'
                    WHEN length(country) > 100 THEN 'country' END AS invalid
        FROM signup_requests
        UNION
        SELECT 'watch', seq,
               CASE WHEN user_id IS NULL THEN 'user_id' WHEN movie_id IS NULL THEN 'movie_id' END,
               NULL
        FROM watch_requests
        UNION
        SELECT 'rating', seq,
               CASE WHEN user_id IS NULL THEN 'user_id' WHEN movie_id IS NULL THEN 'movie_id'
                    WHEN rating IS NULL THEN 'rating' END,
               CASE WHEN isnan(rating) OR rating < 1 OR rating > 5 THEN 'rating' END
        FROM rating_requests
    )
    SELECT feed, seq,
           CASE WHEN missing IS NOT NULL THEN 'missing_field'
                WHEN feed = 'signup' THEN 'too_long' ELSE 'out_of_range' END AS reason,
           coalesce(missing, invalid) AS column_name
    FROM blamed WHERE column_name IS NOT NULL
"""


def _duplicate_keys_sql(key_name: str, key_expr: str, table: str, feed: str) -> str:
    return f"""
        SELECT '{key_name}' AS key_name, key_value,
               count(*) - count(seq) AS stored_rows, count(seq) AS requests
        FROM (
            SELECT {key_expr} AS key_value, NULL AS seq FROM {table}
            UNION ALL SELECT DISTINCT {key_expr}, seq FROM {feed}
        )
        WHERE key_value IS NOT NULL GROUP BY key_value HAVING count(*) > 1
    """


UNIQUE_VIOLATIONS = " UNION ALL ".join(
    [
        _duplicate_keys_sql("username", "username", "users", "signup_requests"),
        _duplicate_keys_sql("email", "email", "users", "signup_requests"),
        _duplicate_keys_sql(
            "watch_pair",
            "user_id || ':' || movie_id",
            "watched_movies",
            "watch_requests",
        ),
        _duplicate_keys_sql(
            "rating_pair", "user_id || ':' || movie_id", "ratings", "rating_requests"
        ),
    ]
)

ORPHAN_ROWS = """
    WITH checked AS (
        SELECT 'watched_movies' AS table_name, watched_id AS row_id, user_id, movie_id
        FROM watched_movies
        UNION SELECT 'ratings', rating_id, user_id, movie_id FROM ratings
        UNION SELECT 'watch_requests', seq, user_id, movie_id FROM watch_requests
        UNION SELECT 'rating_requests', seq, user_id, movie_id FROM rating_requests
    )
    SELECT * FROM (
        SELECT *,
            user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) AS user_missing,
            movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies) AS movie_missing
        FROM checked
    )
    WHERE user_missing OR movie_missing
"""

REGISTER_USERS = f"""
    WITH RECURSIVE {SIGNUPS}
    SELECT * FROM users UNION ALL SELECT * EXCLUDE (seq), created_at FROM created
"""

SIGNUP_OUTCOMES = f"""
    WITH RECURSIVE {SIGNUPS},
    holders AS (
        SELECT username, email, NULL::BIGINT AS since FROM users
        UNION ALL SELECT username, email, seq FROM created
    ),
    flagged AS (
        SELECT *,
               EXISTS (FROM holders h WHERE h.username = s.username AND ifnull(since < seq, true))
                   AS username_taken,
               EXISTS (FROM holders h WHERE h.email = s.email AND ifnull(since < seq, true))
                   AS email_taken
        FROM signups s
    )
    SELECT seq,
           CASE WHEN incomplete THEN 'missing_field' WHEN username_taken OR email_taken THEN 'taken'
                WHEN too_long THEN 'too_long' ELSE 'created' END AS outcome,
           username_taken, email_taken
    FROM flagged
"""

RECORD_WATCHES = f"WITH {MERGED_FACTS} SELECT * FROM merged_watches"
UPSERT_RATINGS = f"WITH {MERGED_FACTS} SELECT * FROM merged_ratings"

_USER_NOT_DELETED = (
    "user_id NOT IN (SELECT user_id FROM delete_requests WHERE user_id IS NOT NULL)"
)
_MOVIE_NOT_DELETED = (
    "movie_id NOT IN (SELECT movie_id FROM delete_requests WHERE movie_id IS NOT NULL)"
)

CASCADE_DELETE = f"""
    SELECT 'watched_movies' AS table_name, watched_id AS row_id, user_id, movie_id
    FROM watched_movies WHERE {_USER_NOT_DELETED} AND {_MOVIE_NOT_DELETED}
    UNION ALL
    SELECT 'ratings', rating_id, user_id, movie_id
    FROM ratings WHERE {_USER_NOT_DELETED} AND {_MOVIE_NOT_DELETED}
    UNION ALL SELECT 'users', user_id, user_id, NULL FROM users WHERE {_USER_NOT_DELETED}
    UNION ALL SELECT 'movies', movie_id, NULL, movie_id FROM movies WHERE {_MOVIE_NOT_DELETED}
"""

USER_MART_AFTER_DELETES = f"""
    WITH facts AS (
        SELECT user_id, true AS is_watch, NULL AS rating, {_MOVIE_NOT_DELETED} AS stays
        FROM watched_movies
        UNION ALL SELECT user_id, false, rating, {_MOVIE_NOT_DELETED} FROM ratings
    )
    SELECT user_id, username,
           count(*) FILTER (stays AND is_watch) AS total_movies_watched,
           count(*) FILTER (stays AND NOT is_watch) AS total_ratings,
           avg(rating) FILTER (stays) AS average_rating,
           count(*) FILTER (NOT stays) AS lost_rows
    FROM users LEFT JOIN facts USING (user_id)
    WHERE {_USER_NOT_DELETED} GROUP BY user_id, username
"""

WRITE_OUTCOMES = f"""
    WITH {VALIDATED_REQUESTS}
    SELECT 'rating' AS feed, seq,
           coalesce(reason, if(
               rating_id IS NULL AND row_number() OVER pair = 1, 'inserted', 'updated'
           )) AS outcome,
           if(reason IS NULL, coalesce(lag(stars) OVER pair, r.rating), NULL) AS previous_rating
    FROM judged_ratings LEFT JOIN ratings r USING (user_id, movie_id)
    WINDOW pair AS (PARTITION BY user_id, movie_id, reason ORDER BY seq)
    UNION ALL
    SELECT 'watch', seq,
           coalesce(reason, if(
               watched_id IS NULL AND seq = min(seq) OVER (PARTITION BY user_id, movie_id),
               'inserted', 'unchanged'
           )),
           NULL
    FROM judged_watches LEFT JOIN watched_movies USING (user_id, movie_id)
"""

MATRIX_CHANGES = f"""
    WITH {PAIRS}, {MERGED_FACTS}
    SELECT user_id, movie_id, if(a.watched IS NULL, 'insert', 'update') AS change_type,
           a.watched AS old_watched, b.watched AS new_watched,
           a.interaction_score AS old_score, b.interaction_score AS new_score
    FROM merged_pairs b LEFT JOIN pairs a USING (user_id, movie_id)
    WHERE (a.watched, a.rating, a.liked) IS DISTINCT FROM (b.watched, b.rating, b.liked)
"""

UPDATE_MOVIE_MART = f"""
    WITH {MERGED_FACTS}
    SELECT movie_id, title,
           (SELECT count(*) FROM merged_watches w WHERE w.movie_id = m.movie_id) AS total_watches,
           (SELECT count(*) FROM merged_ratings r WHERE r.movie_id = m.movie_id) AS total_ratings,
           (SELECT avg(rating) FROM merged_ratings r WHERE r.movie_id = m.movie_id)
               AS average_user_rating
    FROM movies m
"""
