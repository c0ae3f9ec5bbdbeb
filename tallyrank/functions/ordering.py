"""Sort keys that do not depend on floating-point summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANT_DIGITS = 9


def desc_rounded(column: str) -> Column:
    """Return a descending sort key for a positive column, treating values equal to nine significant digits as ties."""
    scale = f"pow(10, {SIGNIFICANT_DIGITS - 1} - floor(log10({column})))"
    return F.expr(f"rint({column} * {scale}) / {scale}").desc()
