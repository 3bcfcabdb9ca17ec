"""String length validation and numeric string parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, rtrim, trim, when
from pyspark.sql.types import DataType

from shelfwise.functions.columns import ColumnOrName

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def is_too_long(text: ColumnOrName, max_length: int) -> Column:
    """Check whether a string exceeds ``max_length`` code points, ignoring trailing space padding."""
    return length(rtrim(text)) > max_length


def parse_number(text: ColumnOrName, target_type: DataType) -> Column:
    """Parse a plain decimal string, rounding to ``target_type``; null if invalid or out of range."""
    return when(_is_number(text), trim(text).try_cast(target_type))


def number_parse_error(text: ColumnOrName, target_type: DataType) -> Column:
    """Return NOT_A_NUMBER or OUT_OF_RANGE where ``parse_number`` fails. Null input is valid."""
    is_number = _is_number(text)
    return when(~is_number, "NOT_A_NUMBER").when(
        is_number & parse_number(text, target_type).isNull(), "OUT_OF_RANGE"
    )


def _is_number(text: ColumnOrName) -> Column:
    return trim(text).rlike(_DECIMAL_PATTERN)
