"""Helpers for expressions over the arrays of a single row."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once.

    An expression that a lambda mentions is otherwise computed again for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def extract_matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_ngrams(words: Column, length: int) -> Column:
    """Every run of `length` words, joined by spaces. `words` is a column or bound by `let`."""
    firsts = F.slice(words, 1, F.greatest(F.size(words) - (length - 1), F.lit(0)))
    return F.transform(
        firsts,
        lambda first, at: F.concat_ws(
            " ", first, *(words[at + step] for step in range(1, length))
        ),
    )


def nested_literal(value: list | dict, kind: str) -> Column:
    """A nested constant as a single literal, where `lit` would make one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), kind)
