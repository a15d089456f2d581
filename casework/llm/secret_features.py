"""Patterns for finding candidate secrets in text, and the features used to classify them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate matching favours recall: a private key block, any long token (with up to two more
# dot-separated segments), and any value of six or more characters after "=" or ":". None of the
# subpatterns can backtrack.
_PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]*+(?:-----END [A-Z ]{0,31}-----)?"
_ASSIGNED_VALUE_PATTERN = r"""(?<=[=:][ \t]?["']?)[^\s"'/=@<(\[{][^\s"',;@]{5,}+"""
_LONG_TOKEN_PATTERN = r"[\w+/-]{16,}+(?:\.[\w-]{8,}+){0,2}+={0,2}+"
CANDIDATE_PATTERN = rf"(?<![\w+/-])(?:{_PRIVATE_KEY_PATTERN}|{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN})"

# Length of the shortest possible `CANDIDATE_PATTERN` match.
MIN_CANDIDATE_LENGTH = 6

# Number of context characters on each side of a candidate.
CONTEXT_CHARACTERS = 60

# Credential prefixes of widely used services and formats.
KEY_PREFIXES = (
    "-----BEGIN",
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gho_",
    "ghp_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Keywords that indicate a credential, a harmless identifier or an example value.
SECRET_WORDS = (
    "apikey",
    "auth",
    "authorization",
    "basic",
    "bearer",
    "credential",
    "credentials",
    "key",
    "pass",
    "passphrase",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)
HARMLESS_WORDS = (
    "build",
    "checksum",
    "commit",
    "digest",
    "etag",
    "guid",
    "hash",
    "id",
    "integrity",
    "md5",
    "name",
    "order",
    "revision",
    "sha",
    "sha1",
    "sha256",
    "url",
    "uuid",
    "version",
)
EXAMPLE_WORDS = ("dummy", "example", "fake", "mock", "placeholder", "sample")

# Path keywords that indicate example files or configuration files.
EXAMPLE_PATH_WORDS = (
    "doc",
    "docs",
    "example",
    "examples",
    "fixtures",
    "readme",
    "test",
    "tests",
)
SETTINGS_PATH_WORDS = (
    "config",
    "credentials",
    "deploy",
    "env",
    "prod",
    "secrets",
    "settings",
)

# Common words in prose, identifiers and placeholders. Random keys contain few of them.
DICTIONARY = (
    "access",
    "account",
    "action",
    "admin",
    "and",
    "api",
    "application",
    "auth",
    "base",
    "build",
    "cache",
    "change",
    "class",
    "client",
    "code",
    "config",
    "connection",
    "content",
    "context",
    "control",
    "create",
    "data",
    "default",
    "delete",
    "document",
    "dummy",
    "enter",
    "environ",
    "error",
    "event",
    "example",
    "factory",
    "false",
    "field",
    "file",
    "for",
    "form",
    "from",
    "get",
    "group",
    "handler",
    "here",
    "home",
    "http",
    "image",
    "index",
    "input",
    "insert",
    "inter",
    "item",
    "key",
    "level",
    "list",
    "load",
    "local",
    "manager",
    "message",
    "model",
    "name",
    "national",
    "new",
    "none",
    "null",
    "number",
    "object",
    "option",
    "output",
    "page",
    "pass",
    "password",
    "path",
    "placeholder",
    "process",
    "project",
    "property",
    "provider",
    "public",
    "read",
    "redacted",
    "replace",
    "report",
    "request",
    "required",
    "resource",
    "response",
    "result",
    "sample",
    "secret",
    "server",
    "service",
    "session",
    "set",
    "source",
    "state",
    "string",
    "system",
    "table",
    "test",
    "text",
    "the",
    "this",
    "time",
    "token",
    "true",
    "type",
    "update",
    "user",
    "value",
    "version",
    "view",
    "with",
    "word",
    "work",
    "write",
    "your",
)


def extract_candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build an array of non-null features from a candidate, its context and its file path."""
    value, before, after, path = (
        F.coalesce(c, F.lit("")) for c in (value, before, after, path)
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    normalised_before = F.lower(F.regexp_replace(before, "([a-z])([A-Z])", "$1 $2"))
    features = [
        F.length(value),
        # Transitions between lowercase, uppercase, digits and other characters.
        match_ratio(r"[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++"),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[0-9a-fA-F]"),
        match_ratio("[^a-zA-Z0-9]"),
        F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(16)),
        1 - F.length(F.regexp_replace(F.lower(value), dictionary_pattern, "")) / length,
        value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)})"),
        before.rlike(r"""[=:]\s*["']?$"""),
        before.rlike(r"://[^\s/:]*:$"),
        normalised_before.rlike(
            _whole_word_pattern(SECRET_WORDS) + r"(?: is)?[^a-z0-9]{0,6}$"
        ),
        normalised_before.rlike(
            _whole_word_pattern(HARMLESS_WORDS) + r"(?: is)?[^a-z0-9]{0,6}$"
        ),
        # Ignore "example" in a hostname, since it says nothing about a nearby key.
        F.lower(F.concat_ws(" ", before, after)).rlike(
            _whole_word_pattern(EXAMPLE_WORDS) + r"(?!\.[a-z])"
        ),
        F.lower(path).rlike(_whole_word_pattern(EXAMPLE_PATH_WORDS)),
        F.lower(path).rlike(_whole_word_pattern(SETTINGS_PATH_WORDS)),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _whole_word_pattern(words: Sequence[str]) -> str:
    return f"(?<![a-z])(?:{'|'.join(words)})(?![a-z])"
