"""Declared schemas of the service's tables, request feeds and model store."""

USER_MOVIE_KEY = ["user_id", "movie_id"]

_PROFILE_SCHEMA = """
    username STRING, email STRING, first_name STRING, last_name STRING,
    city STRING, state STRING, country STRING, age INT
"""

SCHEMAS = {
    "users": f"user_id BIGINT, {_PROFILE_SCHEMA}, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
    "movies": """
        movie_id BIGINT, title STRING, description STRING, genre STRING, release_year INT,
        director STRING, duration_minutes INT, imdb_rating DECIMAL(3,1), created_at TIMESTAMP_NTZ
    """,
    "watched_movies": """
        watched_id BIGINT, user_id BIGINT, movie_id BIGINT, watched_at TIMESTAMP_NTZ
    """,
    "ratings": """
        rating_id BIGINT, user_id BIGINT, movie_id BIGINT,
        rating DECIMAL(2,1), liked BOOLEAN, rated_at TIMESTAMP_NTZ
    """,
    "signup_requests": f"seq BIGINT, {_PROFILE_SCHEMA}, ts TIMESTAMP_NTZ",
    "watch_requests": "seq BIGINT, user_id BIGINT, movie_id BIGINT, ts TIMESTAMP_NTZ",
    "rating_requests": """
        seq BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, liked BOOLEAN, ts TIMESTAMP_NTZ
    """,
    "read_requests": """
        seq BIGINT, endpoint STRING, user_id BIGINT, movie_id BIGINT,
        genre STRING, page_limit INT, page_offset INT, ts TIMESTAMP_NTZ
    """,
    "delete_requests": "seq BIGINT, user_id BIGINT, movie_id BIGINT, ts TIMESTAMP_NTZ",
    "training_runs": """
        run_id STRING, run_name STRING, experiment STRING, status STRING, start_time TIMESTAMP_NTZ,
        params STRUCT<
            n_components: STRING, init: STRING, max_iter: STRING, algorithm: STRING,
            matrix_shape: STRING, num_users: STRING, num_movies: STRING
        >,
        metrics STRUCT<rmse: DOUBLE, mae: DOUBLE, sparsity: DOUBLE, reconstruction_error: DOUBLE>
    """,
    "user_factors": "user_id BIGINT, run_id STRING, features ARRAY<DOUBLE>",
    "movie_factors": "movie_id BIGINT, run_id STRING, features ARRAY<DOUBLE>",
    "model_metadata": """
        run_id STRING, n_components INT, num_users BIGINT, num_movies BIGINT,
        training_date TIMESTAMP_NTZ, rmse DOUBLE, mae DOUBLE
    """,
}

# User and movie columns that the service exposes in addition to the ID.
USER_DETAILS = [
    "username",
    "email",
    "first_name",
    "last_name",
    "city",
    "state",
    "country",
    "age",
]
MOVIE_DETAILS = [
    "title",
    "description",
    "genre",
    "release_year",
    "director",
    "duration_minutes",
    "imdb_rating",
]
