"""Strict parsing of JSON messages."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON object; false for null.

    Spark's parsers stop after the first value and ignore trailing content, so the text is wrapped
    in an array and must parse as exactly one element. Text containing a closing bracket could end
    that array early, so it must also parse as two elements when a second one is appended.
    """

    def count_elements(suffix: str) -> Column:
        wrapped = F.concat(F.lit("["), text, F.lit(suffix))
        return F.array_size(
            F.from_json(wrapped, "array<struct<>>", _STRICT_JSON_OPTIONS)
        )

    starts_with_brace = F.startswith(text, F.lit("{")) | F.regexp_like(
        text, F.lit(r"\A\s+\{")
    )
    is_wrapper_intact = ~F.contains(text, F.lit("]")) | (count_elements(",{}]") == 2)
    return F.coalesce(
        starts_with_brace & (count_elements("]") == 1) & is_wrapper_intact, F.lit(False)
    )


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Parse the text into a struct; null if it is not exactly one JSON object.

    A field of the wrong type becomes null without affecting the others; unknown fields are ignored.
    A number in a string field keeps its original formatting.
    """
    quoted_json = _quote_decimals(text, re.findall(r"(\w+)[ :]string\b", schema))
    return F.when(
        is_json_object(text), F.from_json(quoted_json, schema, _STRICT_JSON_OPTIONS)
    )


def _quote_decimals(text: Column | str, fields: list[str]) -> Column:
    """Quote decimal values in `fields` so the parser does not turn 1.10 into "1.1".

    The regex checks field names last, so all other quotes fail to match within a character or two.
    """
    fields_pattern = "|".join(fields)
    key_end_pattern = rf'"(?=\s*:\s*-?[0-9]+[.eE])(?<="(?:{fields_pattern})")'
    return F.regexp_replace(text, key_end_pattern + r"\s*:\s*([-+.0-9eE]+)", '":"$1"')
