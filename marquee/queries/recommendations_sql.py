"""DuckDB reference SQL for the recommendation queries, using brute-force scoring of all pairs."""

from marquee.queries.common_sql import AS_OF, MODEL, MOVIE_DETAILS, PAIRS

_MODEL_RECOMMENDATIONS = f"""{MODEL},
    model_lists AS (
        SELECT user_id, (row_number() OVER best)::INT AS rank, movie_id, product,
               coalesce(5 * product / nullif(first_value(product) OVER best, 0), 0) AS score
        FROM products ANTI JOIN watched_movies USING (user_id, movie_id)
        WINDOW best AS (PARTITION BY user_id ORDER BY product DESC, movie_id)
    )"""

BEST_RATED_MOVIES = """
    SELECT row_number() OVER (ORDER BY mean_rating DESC, imdb_rating DESC NULLS FIRST, movie_id)
               AS rank, *
    FROM (
        SELECT movie_id, title, imdb_rating,
               coalesce((sum(rating) * 10)::BIGINT / (10 * count(rating)), 0) AS mean_rating
        FROM movies LEFT JOIN ratings USING (movie_id) GROUP BY movie_id, title, imdb_rating
    )
"""

# The next two fragments require an `asks` relation with columns `seq`, `user_id` and `n`.
_FALLBACK_RECOMMENDATIONS = f"""fallback_lists AS (
        SELECT seq, user_id, (row_number() OVER best)::INT AS rank, movie_id, mean_rating AS score
        FROM (SELECT * FROM asks, ({BEST_RATED_MOVIES})) c
        ANTI JOIN watched_movies USING (user_id, movie_id)
        WINDOW best AS (PARTITION BY seq ORDER BY c.rank)
        QUALIFY row_number() OVER best <= n
    )"""

_RESPONSES = f"""{_MODEL_RECOMMENDATIONS}, {_FALLBACK_RECOMMENDATIONS},
    personal AS (
        SELECT seq, user_id, rank, movie_id, score
        FROM asks JOIN model_lists USING (user_id) SEMI JOIN movies USING (movie_id)
        WHERE rank <= n
    ),
    answers AS (
        SELECT *, 'ml_model_nmf' AS source FROM personal
        UNION ALL SELECT *, 'fallback_sql' FROM fallback_lists ANTI JOIN personal USING (seq)
    )"""

_ALL_USER_REQUESTS = "asks AS (SELECT user_id AS seq, user_id, 5 AS n FROM users)"

_FEED_REQUESTS = f"""asks AS (
        SELECT DISTINCT seq, user_id, coalesce(page_limit, 5) AS n, coalesce(ts, {AS_OF}) AS asked
        FROM read_requests WHERE endpoint = 'recommendations' AND user_id IS NOT NULL
    )"""

RECOMMEND_ALL_USERS = f"""
    WITH {_ALL_USER_REQUESTS}, {_RESPONSES}
    SELECT user_id, rank, movie_id, title, score, source FROM answers JOIN movies USING (movie_id)
"""

SERVE_RECOMMENDATIONS = f"""
    WITH {_FEED_REQUESTS}, {_RESPONSES}
    SELECT seq, user_id, rank, movie_id, {MOVIE_DETAILS}, score, source
    FROM answers JOIN movies USING (movie_id)
"""

RECOMMEND_FALLBACK = f"""
    WITH {_ALL_USER_REQUESTS}, {_FALLBACK_RECOMMENDATIONS}
    SELECT user_id, rank, movie_id, title, score FROM fallback_lists JOIN movies USING (movie_id)
"""

RECOMMEND_FROM_MODEL = f"""
    WITH {_MODEL_RECOMMENDATIONS}
    SELECT user_id, rank, movie_id, title, genre, release_year, product AS raw_score, score
    FROM model_lists JOIN movies USING (movie_id) WHERE rank <= 10
"""

RECOMMEND_OFFLINE = f"""
    WITH {MODEL}, {PAIRS}
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY product DESC, movie_id))::INT AS rank,
           movie_id, product AS score
    FROM products ANTI JOIN (FROM pairs WHERE interaction_score > 0) USING (user_id, movie_id)
    QUALIFY rank <= 5
"""

RECOMMEND_AT_REQUEST_TIME = f"""
    WITH {MODEL}, {_FEED_REQUESTS},
    first_watches AS (
        SELECT user_id, movie_id, min(coalesce(ts, {AS_OF})) AS since
        FROM watch_requests GROUP BY user_id, movie_id
    )
    SELECT seq, user_id,
           (row_number() OVER (PARTITION BY seq ORDER BY product DESC, movie_id))::INT AS rank,
           movie_id, product AS score
    FROM asks JOIN products USING (user_id)
    ANTI JOIN watched_movies USING (user_id, movie_id)
    LEFT JOIN first_watches USING (user_id, movie_id)
    WHERE since IS NULL OR since >= asked
    QUALIFY rank <= n
"""

PREDICT_SCORES = f"""
    WITH {MODEL}
    SELECT user_id, movie_id, product AS predicted_score
    FROM products SEMI JOIN watch_requests USING (user_id, movie_id)
"""


def _staleness_sql(side: str) -> str:
    live_table = f"{side}s"
    model_table = f"model_{side}s"
    join_key = f"{side}_id"
    cold_start = f"{live_table} ANTI JOIN {model_table} USING ({join_key})"
    return f"""
        SELECT '{side}' AS side,
               (SELECT count(*) FROM {live_table}) AS live_ids,
               (SELECT count(*) FROM {model_table}) AS model_ids,
               (SELECT count(*) FROM {cold_start}) AS cold_ids,
               (SELECT count(*) FROM {model_table} ANTI JOIN {live_table} USING ({join_key})) AS gone_ids,
               (SELECT count(*) FROM {model_table} WHERE list_sum(features) = 0) AS zero_vectors,
               (SELECT count(*) FROM {cold_start} JOIN watched_movies USING ({join_key})) AS cold_watches
    """


MODEL_STALENESS = (
    f"WITH {MODEL} {_staleness_sql('user')} UNION ALL {_staleness_sql('movie')}"
)

RECOMMENDATION_EXPOSURE = f"""
    WITH {_MODEL_RECOMMENDATIONS}
    SELECT movie_id, title, count(rank) AS times_recommended,
           count(*) FILTER (rank = 1) AS times_first, avg(rank) AS mean_rank,
           (SELECT count(*) FROM watched_movies w WHERE w.movie_id = m.movie_id) AS total_watches
    FROM movies m LEFT JOIN (FROM model_lists WHERE rank <= 5) USING (movie_id)
    GROUP BY movie_id, title
"""

RECOMMENDATION_CHURN = f"""
    WITH {MODEL},
    compared AS (SELECT * FROM user_factors JOIN served_runs USING (run_id) WHERE age <= 2),
    picks AS (
        SELECT age, user_id, movie_id, row_number() OVER (
            PARTITION BY age, user_id
            ORDER BY list_dot_product(u.features, m.features) DESC, movie_id
        ) AS rank
        FROM compared u JOIN movie_factors m USING (run_id)
        ANTI JOIN watched_movies USING (user_id, movie_id)
        QUALIFY rank <= 5
    ),
    places AS (
        SELECT user_id, movie_id,
               max(rank) FILTER (age = 2) AS was, max(rank) FILTER (age = 1) AS now
        FROM picks GROUP BY user_id, movie_id
    )
    SELECT user_id, count(was + now)::INT AS kept,
           (count(now) - kept)::INT AS added, (count(was) - kept)::INT AS dropped,
           max(movie_id) FILTER (was = 1) AS old_first, max(movie_id) FILTER (now = 1) AS new_first
    FROM (SELECT user_id FROM compared GROUP BY user_id HAVING count(*) = 2)
    LEFT JOIN places USING (user_id)
    GROUP BY user_id
"""

RECOMMENDATION_HIT_RATE = f"""
    WITH {_MODEL_RECOMMENDATIONS},
    new_watches AS (
        SELECT DISTINCT user_id, movie_id
        FROM watch_requests SEMI JOIN movies USING (movie_id) SEMI JOIN model_users USING (user_id)
        ANTI JOIN watched_movies USING (user_id, movie_id)
    ),
    asks AS (SELECT DISTINCT user_id AS seq, user_id, 5 AS n FROM new_watches),
    {_FALLBACK_RECOMMENDATIONS},
    results AS (
        SELECT 'ml_model_nmf' AS source, count(*) AS hits, count(DISTINCT user_id) AS users_hit
        FROM model_lists JOIN new_watches USING (user_id, movie_id) WHERE rank <= 5
        UNION ALL
        SELECT 'fallback_sql', count(*), count(DISTINCT user_id)
        FROM fallback_lists JOIN new_watches USING (user_id, movie_id)
    )
    SELECT source, (SELECT count(*) FROM asks) AS users_evaluated, hits, users_hit,
           users_hit / nullif((SELECT count(*) FROM asks), 0) AS hit_rate
    FROM results
"""

LATENT_FEATURE_PROFILES = f"""
    WITH {MODEL},
    weights AS (
        SELECT movie_id, title, genre, unnest(features) AS weight,
               unnest(range(len(features)))::INT AS component
        FROM model_movies JOIN movies USING (movie_id)
    ),
    leanings AS (
        SELECT list_position(features, list_max(features)) - 1 AS strongest
        FROM model_users WHERE list_sum(features) > 0
    )
    SELECT component,
           (row_number() OVER (PARTITION BY component ORDER BY weight DESC, movie_id))::INT AS rank,
           movie_id, title, genre, weight,
           (SELECT count(*) FROM leanings WHERE strongest = component) AS dominant_users
    FROM weights WHERE weight > 0 QUALIFY rank <= 10
"""

# Exact scores for every candidate, used as ground truth for the two approximate searches.
UNWATCHED_SCORES = f"WITH {_MODEL_RECOMMENDATIONS} SELECT user_id, rank, movie_id, product FROM model_lists"

MOVIE_COSINE_SIMILARITIES = f"""
    WITH {MODEL},
    usable AS (
        SELECT * FROM model_movies SEMI JOIN movies USING (movie_id) WHERE list_sum(features) > 0
    ),
    cosines AS (
        SELECT a.movie_id, b.movie_id AS other_id,
               list_cosine_similarity(a.features, b.features) AS cosine
        FROM usable a JOIN usable b ON a.movie_id != b.movie_id
    )
    SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY cosine DESC) AS rank,
           other_id, cosine
    FROM cosines
"""
