"""PII pseudonymization. Null and empty values are left unchanged."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    concat,
    lit,
    repeat,
    sha2,
    substring,
    when,
)

EMAIL_DIGEST_LENGTH = 16


def hash_email(email: Column) -> Column:
    """Return the truncated SHA-256 hex digest of an email address.

    The hash is unsalted so it can be used as a join key. A known address can therefore be
    re-identified: this is pseudonymization, not anonymization.
    """
    digest = substring(sha2(email, 256), 1, EMAIL_DIGEST_LENGTH)
    return when(email != "", digest).otherwise(email)


def mask_name(name: Column) -> Column:
    """Mask all but the first character with asterisks. Single-character names are fully masked."""
    length = char_length(name)
    masked = concat(substring(name, 1, 1), repeat(lit("*"), length - 1))
    return when(length == 1, "***").otherwise(masked)
