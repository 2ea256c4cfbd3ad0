"""DuckDB reference SQL for the training queries that do not require fitting a model."""

from marquee.queries.common_sql import CELLS, MODEL

INTERACTION_MATRIX = f"""
    WITH {CELLS}
    SELECT user_id, movie_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
           dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index, interaction_score
    FROM cells
"""

_MOVIE_COLUMNS = ", ".join(
    f"if({rank} <= (SELECT count(*) FROM popular),"
    f" coalesce(max(interaction_score) FILTER (rank = {rank}), 0), NULL) AS movie_{rank}"
    for rank in range(1, 11)
)

INTERACTION_MATRIX_WIDE = f"""
    WITH {CELLS},
    popular AS (
        SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS rank
        FROM cells GROUP BY movie_id
    )
    SELECT user_id, {_MOVIE_COLUMNS} FROM cells JOIN popular USING (movie_id) GROUP BY user_id
"""

MATRIX_STATS = f"""
    WITH {CELLS}
    SELECT count(DISTINCT user_id) AS num_users, count(DISTINCT movie_id) AS num_movies,
           count(*) AS stored_cells, count(*) FILTER (interaction_score != 0) AS nonzero_cells,
           1 - nonzero_cells / nullif(num_users * num_movies, 0) AS sparsity,
           if(stored_cells = 0, NULL, least(10, num_users - 1, num_movies - 1))::INT AS n_components
    FROM cells
"""

LATEST_FINISHED_RUN = f"""
    WITH {MODEL},
    vectors AS (
        SELECT run_id, features FROM user_factors
        UNION ALL SELECT run_id, features FROM movie_factors
    )
    SELECT experiment, run_id, run_name, start_time, metrics.rmse AS rmse, metrics.mae AS mae,
           (SELECT count(*) FROM user_factors f WHERE f.run_id = r.run_id) AS saved_users,
           (SELECT count(*) FROM movie_factors f WHERE f.run_id = r.run_id) AS saved_movies,
           (SELECT max(len(features)) FROM vectors f WHERE f.run_id = r.run_id)::INT
               AS n_components,
           run_id IN (SELECT run_id FROM served_runs WHERE age = 1) AS serving
    FROM training_runs r WHERE status = 'FINISHED'
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id) = 1
"""

RECONSTRUCTION_METRICS = f"""
    WITH {MODEL}, {CELLS},
    errors AS (
        SELECT *, coalesce(interaction_score, 0) - product AS miss
        FROM products LEFT JOIN cells USING (user_id, movie_id)
    )
    SELECT run_id, count(DISTINCT user_id) AS num_users, count(DISTINCT movie_id) AS num_movies,
           sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
           sqrt(sum(miss * miss)) AS reconstruction_error
    FROM errors GROUP BY run_id
"""
