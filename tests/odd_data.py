"""A small synthetic dataset covering the edge cases that the table constraints allow.

All names, addresses and texts are invented for the tests.
"""

from datetime import datetime, timedelta
from itertools import product
from random import Random

MAX_INT32 = 2**31 - 1

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "Zoë",
    "é",
    "😀",
    "😀x",
    "～",
    "x\n'\"\\\t",
    "n" * 100,
]
STATES = [None, "", "SP", "sp", "RJ", "😀😀"]
GENRES = [None, "", "Drama", "drama", "Drama ", "Comedy/Noir"]
ENDPOINTS = ["user", "movie", "Catalog", "watched", *["catalog", "recommendations"] * 2]
STORED_RATINGS = [None, 1.0, 3.3, 4.1, 5.0]
SUBMITTED_RATINGS = [None, float("nan"), float("inf"), -1.0, 0.96, 5.04, 1e12]
SUBMITTED_RATINGS += [1.0, 1.05, 2.25, 3.96, 4.0, 4.35, 4.95, 5.0] * 3

# The first timestamp falls in a daylight-saving gap in the test session's time zone.
TIMES = [
    datetime(2025, 3, 9, 2, 30, 0, 999_999),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 3, 9, 3, 15),
    datetime(2025, 12, 1),
    datetime(2025, 12, 31, 23, 59, 59, 999_999),
    None,
]
REQUEST_TIMES = [None, TIMES[0], datetime(2026, 1, 8), datetime(2026, 1, 2, 0, 0, 0, 1)]
REQUEST_TIMES += [
    datetime(2026, 1, 1) + timedelta(hours=12 * step) for step in range(8)
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table and request feed."""
    rng = Random(seed)
    choice = rng.choice
    user_ids = [-7, 0, *range(1, 23), 2**40]
    movie_ids = [-3, 0, *range(1, 16), 2**50]
    user_fks = [*user_ids, 77, 2**40 + 2]
    movie_fks = [*movie_ids, 88, 99]

    def sample_pairs(count: int) -> list[tuple[int, int]]:
        excluded = {
            (u, m) for u, m in product(user_fks, movie_fks) if u == 22 or m == 15
        }
        return rng.sample(sorted(set(product(user_fks, movie_fks)) - excluded), count)

    def make_feed(count: int, make_payload) -> list[tuple]:
        rows = [
            (3 * seq - 20, *make_payload(), choice(REQUEST_TIMES))
            for seq in range(count)
        ]
        rows += rng.choices(rows, k=count // 5) + [rows[0]] * (count // 2)
        rng.shuffle(rows)
        return rows

    def make_request_ids() -> tuple:
        random_pair = choice([None, *user_fks, *[2] * 9]), choice([None, *movie_fks])
        return choice([(3, 4), random_pair, random_pair])

    def make_signup_payload() -> tuple:
        def make_text(max_length: int) -> str | None:
            return choice(
                [None, "😀" * max_length, "x" * (max_length + 1), "", *["ab"] * 30]
            )

        username = choice(
            [make_text(100), "popular", *[f"user{rng.randrange(60)}"] * 3]
        )
        email = choice([make_text(255), *[f"{rng.randrange(60)}@example.com"] * 5])
        return (
            username,
            email,
            *map(make_text, [100, 100, 100, 2, 100]),
            choice([None, -1, 30]),
        )

    def make_read_payload() -> tuple:
        endpoint = choice(ENDPOINTS)
        limit = choice([None, -1, 0, 1, 1, 3, 10, MAX_INT32])
        offset = choice([None, None, -1, 0, 2, 17, 18, MAX_INT32])
        return (
            endpoint,
            *make_request_ids(),
            choice([*GENRES, "Western"]),
            limit,
            offset,
        )

    def make_factors(run_id: str, ids: list[int], rank: int) -> list[tuple]:
        shared_vectors = [[0.0] * rank, [0.25] * rank]
        return [
            (
                entity_id,
                run_id,
                choice(
                    [
                        *shared_vectors,
                        *[[choice([0, 0, 1, 2, 5]) / 8 for _ in range(rank)]] * 6,
                    ]
                ),
            )
            for entity_id in rng.sample(ids, len(ids) - 3)
        ]

    watches = sorted(
        {
            *sample_pairs(130),
            *((1, movie_id) for movie_id in movie_fks if movie_id != 15),
        }
    )
    start_time = datetime(2025, 6, 1)
    return {
        "users": [
            (
                user_id,
                f"user{user_id}" if user_id else "",
                f"{user_id}@example.com" if user_id else "",
            )
            + (
                choice(TEXTS),
                choice(TEXTS),
                choice(TEXTS),
                choice(STATES),
                choice([None, "", "Brazil"]),
            )
            + (choice([None, 0, 999]), choice(TIMES), choice(TIMES))
            for user_id in user_ids
        ],
        "movies": [
            (
                movie_id,
                choice(TEXTS[1:]),
                choice([*TEXTS, "long " * 8000]),
                choice(GENRES),
                choice([None, 1999]),
            )
            + (
                choice(TEXTS),
                choice([None, 90]),
                choice([None, 0.0, 6.9, 7.0, 7.0, 10.0]),
                choice(TIMES),
            )
            for movie_id in movie_ids
        ],
        "watched_movies": [
            (2**33 + 2 * n, *pair, choice(TIMES)) for n, pair in enumerate(watches)
        ],
        "ratings": [
            (
                n - 500,
                *pair,
                choice(STORED_RATINGS),
                choice([None, True, False]),
                choice(TIMES),
            )
            for n, pair in enumerate(sample_pairs(90))
        ],
        "signup_requests": make_feed(150, make_signup_payload),
        "watch_requests": make_feed(200, make_request_ids),
        "rating_requests": make_feed(
            250,
            lambda: (
                *make_request_ids(),
                choice(SUBMITTED_RATINGS),
                choice([None, None, True, False]),
            ),
        ),
        "read_requests": make_feed(250, make_read_payload),
        "delete_requests": make_feed(
            8, lambda: (choice([None, 5, 6, 77]), choice([None, None, 2, 88]))
        ),
        "training_runs": [
            ("b", "tied", "Collaborative B", "FINISHED", start_time),
            (
                "a",
                None,
                "my-COLLABORATIVE",
                "FINISHED",
                start_time,
                None,
                {"rmse": 0.5},
            ),
            (
                "c",
                "older",
                "my-COLLABORATIVE",
                "FINISHED",
                start_time - timedelta(days=1),
            ),
            (
                "d",
                "failed",
                "my-COLLABORATIVE",
                "FAILED",
                start_time + timedelta(days=1),
            ),
            ("e", "other", "sandbox", "FINISHED", start_time + timedelta(days=2)),
            (
                "f",
                "lower case",
                "collaborative",
                "finished",
                start_time + timedelta(days=3),
            ),
        ],
        "user_factors": [
            *make_factors("a", user_fks, 3),
            *make_factors("b", user_fks, 1),
            *make_factors("d", user_fks, 2),
        ],
        "movie_factors": [
            *make_factors("a", movie_fks, 3),
            *make_factors("b", movie_fks, 1),
        ],
    }
