"""Common table expressions shared by the DuckDB reference queries."""

AS_OF = "TIMESTAMP '2026-01-08 00:00:00'"

MOVIE_DETAILS = (
    "title, description, genre, release_year, director, duration_minutes, imdb_rating"
)
USER_DETAILS = "username, email, first_name, last_name, city, state, country, age"


def build_scored_pairs_cte(name: str, watched: str, ratings: str) -> str:
    """Build a CTE called `name` that scores the union of watches and ratings with no matching watch."""
    return f"""{name} AS (
        SELECT *, rating * 0.7::DOUBLE + liked * 0.3::DOUBLE AS interaction_score FROM (
            SELECT user_id, movie_id, 1 AS watched,
                   coalesce(rating, 0)::DOUBLE AS rating, coalesce(liked::INT, 0) AS liked
            FROM {watched} LEFT JOIN {ratings} USING (user_id, movie_id)
            UNION ALL
            SELECT user_id, movie_id, 0, rating::DOUBLE, liked::INT
            FROM {ratings} ANTI JOIN {watched} USING (user_id, movie_id)
        )
    )"""


PAIRS = build_scored_pairs_cte("pairs", "watched_movies", "ratings")

CELLS = f"""{PAIRS},
    cells AS (
        SELECT user_id, movie_id, interaction_score FROM pairs WHERE interaction_score IS NOT NULL
    )"""

USER_MART = """user_mart AS (
    SELECT user_id, username, city, state, country, age,
           (SELECT count(DISTINCT movie_id) FROM watched_movies w WHERE w.user_id = u.user_id)
               AS total_movies_watched,
           (SELECT count(DISTINCT movie_id) FROM ratings r WHERE r.user_id = u.user_id)
               AS total_ratings,
           (SELECT avg(rating) FROM ratings r WHERE r.user_id = u.user_id) AS average_rating,
           date_trunc('second', created_at) AS created_at
    FROM users u
)"""

MOVIE_MART = """movie_mart AS (
    SELECT movie_id, title, genre, release_year, director, duration_minutes,
           imdb_rating::DOUBLE AS imdb_rating,
           (SELECT count(DISTINCT user_id) FROM watched_movies w WHERE w.movie_id = m.movie_id)
               AS total_watches,
           (SELECT count(DISTINCT user_id) FROM ratings r WHERE r.movie_id = m.movie_id)
               AS total_ratings,
           (SELECT avg(rating) FROM ratings r WHERE r.movie_id = m.movie_id)
               AS average_user_rating,
           date_trunc('second', created_at) AS created_at
    FROM movies m
)"""

RATING_METRICS = """
    count(*) AS total_ratings, avg(rating) AS average_rating,
    sum(liked::INT)::BIGINT AS total_likes, sum(liked::INT) * 100 / count(*) AS like_percentage
"""

RATINGS_MART = f"""ratings_mart AS (
    SELECT movie_id, title, {RATING_METRICS}, {AS_OF} AS last_updated
    FROM ratings LEFT JOIN movies USING (movie_id)
    GROUP BY movie_id, title
)"""

MATRIX_MART = f"""{PAIRS},
    matrix_mart AS (
        SELECT user_id, username, movie_id, title, watched, rating, liked, interaction_score
        FROM pairs LEFT JOIN users USING (user_id) LEFT JOIN movies USING (movie_id)
    )"""

MARTS = f"{USER_MART}, {MOVIE_MART}, {RATINGS_MART}, {MATRIX_MART}"

MODEL = """served_runs AS (
        SELECT run_id, row_number() OVER (ORDER BY start_time DESC, run_id) AS age
        FROM training_runs
        WHERE status = 'FINISHED' AND contains(lower(experiment), 'collaborative')
    ),
    model_users AS (SELECT * FROM user_factors JOIN served_runs USING (run_id) WHERE age = 1),
    model_movies AS (SELECT * FROM movie_factors JOIN served_runs USING (run_id) WHERE age = 1),
    products AS NOT MATERIALIZED (
        SELECT run_id, user_id, movie_id, list_dot_product(u.features, m.features) AS product
        FROM model_users u JOIN model_movies m USING (run_id)
    )"""

_UNKNOWN_IDS = """
    WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
    WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
"""

VALIDATED_REQUESTS = f"""judged_watches AS (
        SELECT DISTINCT *,
               CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_field'
                    {_UNKNOWN_IDS} END AS reason
        FROM watch_requests
    ),
    judged_ratings AS (
        SELECT DISTINCT *, try_cast(rating::VARCHAR AS DECIMAL(2, 1)) AS stars,
               CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN 'missing_field'
                    WHEN isnan(rating) OR rating < 1 OR rating > 5 THEN 'out_of_range'
                    {_UNKNOWN_IDS} END AS reason
        FROM rating_requests
    )"""

MERGED_FACTS = f"""{VALIDATED_REQUESTS},
    first_watches AS (
        SELECT * FROM judged_watches WHERE reason IS NULL
        QUALIFY seq = min(seq) OVER (PARTITION BY user_id, movie_id)
    ),
    merged_watches AS (
        SELECT * FROM watched_movies
        UNION ALL
        SELECT (SELECT coalesce(max(watched_id), 0) FROM watched_movies)
                   + row_number() OVER (ORDER BY seq),
               user_id, movie_id, coalesce(ts, {AS_OF})
        FROM first_watches ANTI JOIN watched_movies USING (user_id, movie_id)
    ),
    last_ratings AS (
        SELECT *, min(seq) OVER pair AS first_seq FROM judged_ratings WHERE reason IS NULL
        WINDOW pair AS (PARTITION BY user_id, movie_id)
        QUALIFY seq = max(seq) OVER pair
    ),
    merged_ratings AS (
        SELECT * FROM ratings ANTI JOIN last_ratings USING (user_id, movie_id)
        UNION ALL
        SELECT coalesce(
                   rating_id,
                   (SELECT coalesce(max(rating_id), 0) FROM ratings)
                       + row_number() OVER (PARTITION BY rating_id IS NULL ORDER BY first_seq)
               ),
               user_id, movie_id, stars, coalesce(l.liked, l.rating >= 4), coalesce(ts, {AS_OF})
        FROM last_ratings l LEFT JOIN ratings USING (user_id, movie_id)
    ),
    {build_scored_pairs_cte("merged_pairs", "merged_watches", "merged_ratings")}"""

# Processes sign-ups sequentially in a recursive CTE. Requires `WITH RECURSIVE`.
SIGNUPS = f"""signups AS (
        SELECT DISTINCT *,
               username IS NULL OR email IS NULL OR first_name IS NULL OR last_name IS NULL
                   OR city IS NULL OR state IS NULL AS incomplete,
               length(state) > 2 OR length(email) > 255 OR 100 < greatest(
                   length(username), length(first_name), length(last_name), length(city),
                   length(country)
               ) AS too_long
        FROM signup_requests
    ),
    contenders AS MATERIALIZED (
        SELECT seq, username, email, row_number() OVER (ORDER BY seq) AS turn
        FROM signups ANTI JOIN users a USING (username) ANTI JOIN users b USING (email)
        WHERE NOT incomplete AND NOT too_long
    ),
    walk(turn, winner, taken) AS (
        SELECT 0::BIGINT, NULL::BIGINT, []::VARCHAR[]
        UNION ALL
        SELECT turn, if(wins, seq, NULL), if(wins, taken || wanted, taken) FROM (
            SELECT c.turn, seq, taken, ['u' || username, 'e' || email] AS wanted,
                   NOT list_has_any(taken, wanted) AS wins
            FROM walk w JOIN contenders c ON c.turn = w.turn + 1
        )
    ),
    created AS (
        SELECT seq,
               (SELECT coalesce(max(user_id), 0) FROM users) + row_number() OVER (ORDER BY seq)
                   AS user_id,
               username, email, first_name, last_name, city, state,
               coalesce(country, 'Brazil') AS country, coalesce(age, 0) AS age,
               coalesce(ts, {AS_OF}) AS created_at
        FROM signups SEMI JOIN walk ON seq = winner
    )"""
