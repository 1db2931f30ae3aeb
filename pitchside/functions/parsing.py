"""Column expressions that type raw text: decimals, timestamps, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed sometimes writes negative numbers with the Unicode minus sign U+2212.
UNICODE_MINUS = "−"
# A decimal number: optional sign, digits, optional point and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

MEASURES = ("expected_goals", "expected_assists", "expected_goal_involvements",
            "expected_goals_conceded")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_text(c: str | Column) -> Column:
    """Text with U+2212 read as '-' and surrounding spaces removed."""
    return F.trim(F.translate(_col(c), UNICODE_MINUS, "-"))


def is_decimal_text(c: str | Column) -> Column:
    """True when the (normalized) text is a plain decimal number; NULL for NULL."""
    return normalized_text(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: str | Column) -> Column:
    """Decimal text to double; NULL, empty, 'NaN' or other text give NULL."""
    return F.when(is_decimal_text(c), normalized_text(c).cast("double"))


def is_bad_text(c: str | Column) -> Column:
    """True for non-NULL text that is not a decimal number."""
    return _col(c).isNotNull() & ~F.coalesce(is_decimal_text(c), F.lit(False))


def kickoff_timestamp(c: str | Column) -> Column:
    """ISO-8601 UTC text such as 2024-08-16T15:00:00Z to a naive timestamp."""
    return F.to_timestamp_ntz(F.substring(_col(c), 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))


def kickoff_date(c: str | Column) -> Column:
    """The date given by the first ten characters (YYYY-MM-DD)."""
    return F.to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def fixture_timestamp(c: str | Column) -> Column:
    """Fixture feed time 'YYYY-MM-DD HH:MM:SS' to a naive timestamp."""
    return F.to_timestamp_ntz(_col(c), F.lit("yyyy-MM-dd HH:mm:ss"))


def naive_literal(ts: str) -> Column:
    """A TIMESTAMP_NTZ literal from 'YYYY-MM-DD HH:MM:SS' text."""
    return F.lit(ts).cast("timestamp_ntz")
