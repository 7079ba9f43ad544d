"""Regular expressions for strict CSV validation and parsing.

Spark's CSV reader repairs malformed quoting and parses ``NaN`` or ``1e3`` as numbers. These patterns
validate each line before it reaches the reader. Their quantifiers are possessive, so matching takes
linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Make Spark's CSV reader and writer escape embedded quotes by doubling them instead of using a backslash.
CSV_DIALECT = {"escape": '"'}

QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = f'(?:"{QUOTED_TEXT}"|[^",]*+)'
INTEGER = r"-?+\d++"
# Limit the integer part to 308 digits so the value cannot overflow a double.
NUMBER = r"-?+\d{1,308}+(?:\.\d++)?+"
# Values that Spark's schema inference parses as a label of 0 or 1.
INFERRED_CLASS = r"[01](?:\.0*+)?+"
# A decimal number in any notation and of any magnitude; it may overflow to infinity.
ANY_DECIMAL = r"[-+]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][-+]?+\d++)?+"
DATE = r"\d{4}-\d\d-\d\d"


def whole(pattern: str) -> str:
    """Anchor ``pattern`` so that it must match the entire string."""
    return rf"\A(?:{pattern})\z"


def build_field_pattern(pattern: str) -> str:
    """Build a regex for an optionally quoted field whose value matches ``pattern``."""
    return f'(?:{pattern}|"(?:{pattern})")'


def is_well_quoted(line: Column) -> Column:
    """Check that quotes only enclose entire fields and that embedded quotes are doubled."""
    return ~line.contains('"') | line.rlike(whole(f"{FIELD}(?:,{FIELD})*+"))


def split_raw_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD}),")
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape any embedded quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
