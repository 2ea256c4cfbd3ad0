"""A pure-Python reference service that processes requests sequentially to verify the batch jobs."""

from decimal import ROUND_HALF_UP, Decimal

from tests.support import AS_OF

TEXT_LIMITS = (100, 255, 100, 100, 100, 2, 100)


class ReferenceService:
    def __init__(self, tables):
        self.users = {row[0]: row for row in tables.get("users", [])}
        self.movie_ids = {row[0] for row in tables.get("movies", [])}
        self.watches = {row[1:3]: row[3:] for row in tables.get("watched_movies", [])}
        self.ratings = {
            row[1:3]: (row[3] and Decimal(str(row[3])), *row[4:])
            for row in tables.get("ratings", [])
        }
        self.last_user_id = max(self.users, default=0)

    def signup(self, *request):
        *text_fields, age, timestamp = request
        username, email, *_, country = text_fields
        if None in text_fields[:6] or any(
            len(t or "") > max_length for t, max_length in zip(text_fields, TEXT_LIMITS)
        ):
            return
        if any(user[1] == username or user[2] == email for user in self.users.values()):
            return
        self.last_user_id += 1
        profile = *text_fields[:6], "Brazil" if country is None else country, age or 0
        self.users[self.last_user_id] = (
            self.last_user_id,
            *profile,
            timestamp,
            timestamp,
        )

    def watch(self, user_id, movie_id, timestamp):
        if user_id in self.users and movie_id in self.movie_ids:
            self.watches.setdefault((user_id, movie_id), (timestamp,))

    def rating(self, user_id, movie_id, raw_rating, liked, timestamp):
        if (
            user_id in self.users
            and movie_id in self.movie_ids
            and raw_rating is not None
            and 1 <= raw_rating <= 5
        ):
            rounded_rating = Decimal(str(raw_rating)).quantize(
                Decimal("0.1"), ROUND_HALF_UP
            )
            self.ratings[user_id, movie_id] = (
                rounded_rating,
                raw_rating >= 4 if liked is None else liked,
                timestamp,
            )

    def delete(self, user_id, movie_id, _timestamp):
        self.users.pop(user_id, None)
        self.movie_ids.discard(movie_id)
        for fact_table in (self.watches, self.ratings):
            for key in [
                key for key in fact_table if key[0] == user_id or key[1] == movie_id
            ]:
                del fact_table[key]

    def replay(self, tables):
        """Apply the requests from all write feeds, ordered by timestamp, feed and seq."""
        handlers = [self.signup, self.watch, self.rating, self.delete]
        requests = {
            (row[-1] or AS_OF, feed_idx, row[0]): row[1:-1]
            for feed_idx, handler in enumerate(handlers)
            for row in tables.get(f"{handler.__name__}_requests", [])
        }
        for (timestamp, feed_idx, _), payload in sorted(requests.items()):
            handlers[feed_idx](*payload, timestamp)
        return self
