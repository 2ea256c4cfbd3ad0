"""DuckDB reference SQL for the final state of each streaming job."""

from marquee.queries.common_sql import (
    AS_OF,
    VALIDATED_REQUESTS,
    MERGED_FACTS,
    RATING_METRICS,
    SIGNUPS,
)
from marquee.queries.recommendations_sql import SERVE_RECOMMENDATIONS

# IDs assigned to new rows assume the entire feed is processed in a single batch.
STREAM_WATCHES = f"WITH {MERGED_FACTS} SELECT * FROM merged_watches"
STREAM_RATINGS = f"WITH {MERGED_FACTS} SELECT * FROM merged_ratings"

STREAM_SIGNUPS = f"WITH RECURSIVE {SIGNUPS} SELECT * FROM created"

STREAM_RATINGS_MART = f"""
    WITH {MERGED_FACTS} SELECT movie_id, {RATING_METRICS} FROM merged_ratings GROUP BY movie_id
"""

STREAM_INTERACTION_MATRIX = f"WITH {MERGED_FACTS} SELECT * FROM merged_pairs"

STREAM_RECOMMENDATIONS = f"""
    SELECT seq, user_id, rank, movie_id, source FROM ({SERVE_RECOMMENDATIONS})
"""

STREAM_MOST_WATCHED = f"""
    WITH {VALIDATED_REQUESTS},
    daily AS (
        SELECT coalesce(ts, {AS_OF})::DATE AS watch_day, movie_id,
               count(DISTINCT user_id) AS viewers
        FROM judged_watches WHERE reason IS NULL GROUP BY watch_day, movie_id
    )
    SELECT watch_day, (row_number() OVER chart)::INT AS rank, movie_id, title, viewers
    FROM daily JOIN movies USING (movie_id)
    WINDOW chart AS (PARTITION BY watch_day ORDER BY viewers DESC, movie_id)
    QUALIFY rank <= 10
"""

STREAM_REJECT_MONITOR = f"""
    WITH {VALIDATED_REQUESTS}
    SELECT date_trunc('hour', coalesce(ts, {AS_OF})) AS hour_start,
           coalesce(reason, 'accepted') AS verdict, count(*) AS requests
    FROM judged_ratings GROUP BY hour_start, verdict
"""

STREAM_WATCH_TO_RATING = """
    WITH watches AS (
        SELECT user_id, movie_id, min(ts) AS watched_at FROM watch_requests
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY user_id, movie_id
    )
    SELECT w.user_id, w.movie_id, watched_at, ts AS rated_at, rating
    FROM watches w LEFT JOIN rating_requests r
        ON r.user_id = w.user_id AND r.movie_id = w.movie_id AND rating BETWEEN 1 AND 5
        AND ts BETWEEN watched_at AND watched_at + INTERVAL 24 HOURS
    QUALIFY row_number() OVER (PARTITION BY w.user_id, w.movie_id ORDER BY ts, seq) = 1
"""
