"""Synthetic labelled findings for training the secret scanner until reviewed ones are available.

Generation is rule-based: values of each kind are derived from hashes of the row number and placed
in contexts typical of that kind. None of them is a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.expressions import nested_literal
from casework.llm.secret_features import (
    DICTIONARY,
    EXAMPLE_WORDS,
    HARMLESS_WORDS,
    KEY_PREFIXES,
    SECRET_WORDS,
)

FINDINGS_PER_CASE = 80

# Key-value separators and source file paths for the generated findings.
KEY_VALUE_SEPARATORS = (' = "', "=", ": ", "='", '": "', " ", " is ")
ORDINARY_PATHS = (
    "",
    "",
    "news/item",
    "src/client.py",
    "config/prod.yml",
    ".env",
    "docs/setup.md",
)
EXAMPLE_PATHS = (
    "docs/setup.md",
    "tests/fixtures/login.json",
    "README.md",
    "examples/client.py",
)

# Maps each kind of value to (contexts where it is a secret, contexts where it is not).
CASES = {
    "hex": (
        ("secret_name", "secret_name", "url_login"),
        ("harmless_name", "other_name", "prose"),
    ),
    "uuid": (("secret_name",), ("harmless_name", "other_name", "prose")),
    "random": (
        ("secret_name", "url_login", "other_name", "prose"),
        ("harmless_name", "example"),
    ),
    "prefixed": (("secret_name", "harmless_name", "other_name", "prose"), ("example",)),
    "key_block": (("secret_name", "other_name", "prose"), ()),
    "password": (
        ("secret_name", "secret_name", "url_login"),
        ("harmless_name", "other_name"),
    ),
    "identifier": (
        (),
        ("secret_name", "secret_name", "harmless_name", "other_name", "prose"),
    ),
    "word": ((), ("secret_name", "url_login", "other_name")),
    "filler": ((), ("secret_name", "secret_name", "prose")),
    "long_word": ((), ("prose", "prose", "other_name")),
    "number": ((), ("prose", "harmless_name", "other_name")),
}


def generate_synthetic_findings(
    spark: SparkSession, rows_per_case: int = FINDINGS_PER_CASE
) -> DataFrame:
    """Generate rows with `value`, `before`, `after`, `path` and `is_secret`."""
    cases = [
        {"kind": kind, "place": context, "is_secret": is_secret}
        for kind, contexts_by_label in CASES.items()
        for is_secret, contexts in zip((True, False), contexts_by_label)
        for context in contexts
    ]
    cases_array = nested_literal(
        cases, "array<struct<kind: string, place: string, is_secret: boolean>>"
    )
    seed_rows = spark.range(len(cases) * rows_per_case, numPartitions=1).select(
        "id",
        F.inline(F.array(cases_array[F.col("id") % len(cases)])),
        F.sha2(F.col("id").cast("string"), 512).alias("hex"),
        F.array(
            *(_pseudo_random_choice(DICTIONARY, f"word {n}") for n in range(8))
        ).alias("words"),
    )
    path = F.when(
        F.col("place") == "example", _pseudo_random_choice(EXAMPLE_PATHS, "path")
    )
    return seed_rows.select(
        _case_when("kind", _build_value_exprs()).alias("value"),
        _case_when("place", _build_context_exprs()).alias("before"),
        F.concat(
            _pseudo_random_choice(('" ', " ", "\n", ". "), "after"), F.col("words")[7]
        ).alias("after"),
        path.otherwise(_pseudo_random_choice(ORDINARY_PATHS, "path")).alias("path"),
        "is_secret",
    )


def _build_value_exprs() -> dict[str, Column]:
    hex_digest, words = F.col("hex"), F.col("words")
    base64_digest = F.regexp_replace(F.base64(F.unhex(hex_digest)), r"\s", "")
    size = 16 + _pseudo_random_index(33, "size")
    identifier_words = F.slice(words, 1, 2 + _pseudo_random_index(3, "size"))
    digits = F.translate(hex_digest, "abcdef", "")
    prefix = _pseudo_random_choice(KEY_PREFIXES[1:], "prefix")
    return {
        "hex": _randomise_case(
            F.left(hex_digest, _pseudo_random_choice(("24", "32", "40", "64"), "size"))
        ),
        "uuid": F.regexp_replace(
            hex_digest, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "random": F.left(base64_digest, size + 8),
        "prefixed": F.concat(
            prefix, _randomise_case(F.left(F.translate(base64_digest, "+/", ""), size))
        ),
        "key_block": F.concat(
            F.lit("-----BEGIN PRIVATE KEY-----\n"), F.repeat(base64_digest, size - 15)
        ),
        "password": F.concat(
            F.left(F.initcap(words[0]), _pseudo_random_index(8, "stem")),
            F.left(base64_digest, _pseudo_random_index(9, "size")),
            _pseudo_random_choice(("", "", "!", "#", "$"), "mark"),
            F.left(digits, F.lit(3)),
        ),
        "identifier": _randomise_case(
            F.replace(
                F.initcap(F.array_join(identifier_words, " ")),
                F.lit(" "),
                _pseudo_random_choice(
                    ("", "_", "-", "/", ".", "-2024-", "/v2/"), "joint"
                ),
            )
        ),
        "word": _randomise_case(
            F.concat(_pseudo_random_choice(("", "", "$", "${"), "mark"), words[0])
        ),
        "filler": F.concat(
            F.when(_pseudo_random_index(2, "bare") == 0, prefix).otherwise(""),
            F.repeat(
                _pseudo_random_choice(("x", "X", "0", "*", "-", "_"), "filler"), size
            ),
        ),
        "long_word": _randomise_case(
            F.initcap(F.left(F.translate(hex_digest, "0123456789", "nrstlhiuog"), size))
        ),
        "number": F.left(digits, size - 10),
    }


def _build_context_exprs() -> dict[str, Column]:
    words = F.col("words")
    prose = F.concat_ws(" ", words[4], words[5], F.lit(""))

    def build_assignment(name: Column) -> Column:
        qualified = F.concat(
            _pseudo_random_choice(("", "", "db_", "client-", "app."), "qualifier"), name
        )
        return F.concat(
            prose,
            _randomise_case(qualified, "name case"),
            _pseudo_random_choice(KEY_VALUE_SEPARATORS, "assignment"),
        )

    secret_assignment = build_assignment(_pseudo_random_choice(SECRET_WORDS, "name"))
    other_words = sorted(set(DICTIONARY) - {*SECRET_WORDS, *HARMLESS_WORDS})
    return {
        "secret_name": secret_assignment,
        "harmless_name": build_assignment(
            _pseudo_random_choice(HARMLESS_WORDS, "name")
        ),
        "other_name": build_assignment(_pseudo_random_choice(other_words, "name")),
        "url_login": F.concat(prose, F.lit("scheme://"), words[6], F.lit(":")),
        "example": F.concat_ws(
            " ", _pseudo_random_choice(EXAMPLE_WORDS, "example"), secret_assignment
        ),
        "prose": F.concat(
            prose, _pseudo_random_choice(other_words, "name"), F.lit(" ")
        ),
    }


def _pseudo_random_index(num_choices: int, salt: str) -> Column:
    """Return a deterministic index below `num_choices` by hashing the row id with `salt`."""
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(num_choices)).cast("int")


def _pseudo_random_choice(values: Sequence[str], salt: str) -> Column:
    return nested_literal(list(values), "array<string>")[
        _pseudo_random_index(len(values), salt)
    ]


def _randomise_case(text: Column, salt: str = "case") -> Column:
    return F.when(_pseudo_random_index(4, salt) == 0, F.upper(text)).otherwise(text)


def _case_when(column: str, branches: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col(column) == name, value) for name, value in branches.items())
    )
