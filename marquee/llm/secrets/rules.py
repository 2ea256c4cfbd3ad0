"""Secret detection rules."""

from typing import NamedTuple


class SecretRule(NamedTuple):
    """A rule that detects one kind of secret. Matches are leftmost-longest and non-overlapping.

    A match is discarded if it is shorter than `min_bytes` or does not fully match `confirm`, but it
    still consumes its input. Expressing length limits this way keeps counted repetitions out of the
    combined DFA.
    """

    kind: str
    pattern: str
    min_bytes: int = 1
    confirm: str | None = None


# Patterns for a credential name with its assignment operator, and for one character of its value.
_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_VALUE_PATTERN = r"[A-Za-z0-9+/_.=-]"

# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        f"{_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}+",
        confirm=f"{_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}{{12,}}",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_bytes=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Published key and token formats, and passwords embedded in URLs.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----"),
    SecretRule("github_token", r"gh[oprsu]_[A-Za-z0-9]+", min_bytes=40),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", min_bytes=24),
    SecretRule("bearer_token", f"Bearer {_VALUE_PATTERN}+", min_bytes=27),
    SecretRule("url_password", r"://[\w.%-]+:[^\s:/@]+@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
