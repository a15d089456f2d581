"""Looking at what a plan would send between executors."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def count_shuffles_with_column(rows: DataFrame, column: str) -> int:
    """The number of shuffles in the plan whose input has a column that matches the pattern."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return sum(bool(re.search(rf"\b({column})#", columns)) for columns in inputs)
