"""Column expressions for parsing headerless, unquoted CSV lines.

Spark's CSV reader cannot distinguish a missing weight from a malformed one when field counts vary,
and its casts are more permissive than the file format, so fields are regex-checked before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from signfold.functions.signs import DEFAULT_WEIGHT

PADDING = " \t\r"
ID_PATTERN = r"[+-]?[0-9]+"
WEIGHT_PATTERN = (
    r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)"
)


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces, tabs and carriage returns."""
    return _trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into an array of its first three fields plus any unsplit remainder."""
    return F.split(line, ",", 4)


def parse_id(field: Column) -> Column:
    """Parse a 64-bit id, returning null if the field is missing, not an integer or out of range."""
    return _cast_if_matching(_trim(field), ID_PATTERN, "bigint")


def parse_weight(field: Column) -> Column:
    """Parse a weight, returning the default if it is missing or empty and null if non-numeric."""
    text = _trim(field)
    return F.when(text.isNull() | (text == ""), DEFAULT_WEIGHT).otherwise(
        _cast_if_matching(text, WEIGHT_PATTERN, "double")
    )


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(PADDING))


def _cast_if_matching(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
