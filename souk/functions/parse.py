"""Parsing of raw form strings into typed values, all as JVM-side column expressions.

Unparseable input becomes NULL (and callers flag it) instead of raising, so one bad post never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` alone keeps tabs and newlines)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_blank(c: Column) -> Column:
    """True for NULL, '' and strings of white space only."""
    return c.isNull() | ~c.rlike(r"(?U)\S")


def parse_integer(c: Column, dtype: str = "bigint") -> Column:
    """An optional '-' and ASCII digits after stripping, when the value fits ``dtype``; else NULL."""
    s = strip(c)
    return F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast(dtype))


def parse_loose_id(c: Column) -> Column:
    """Chat form ids: NULL, '', 'none' and 'null' (any case) mean no id; else a decimal integer or NULL."""
    s = strip(c)
    return F.when(F.lower(s).isin("", "none", "null"), F.lit(None).cast("bigint")).otherwise(parse_integer(c))


def parse_money(c: Column) -> Column:
    """A decimal with at most two fraction digits that fits decimal(10,2); else NULL."""
    s = strip(c)
    return F.when(s.rlike(r"^-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"), s.try_cast("decimal(10,2)"))


def parse_minute_time(c: Column) -> Column:
    """A form date-time 'YYYY-MM-DDTHH:MM' as timestamp_ntz; else NULL."""
    s = strip(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"), s.try_cast("timestamp_ntz"))


def ts_literal(value) -> Column:
    """A zone-free timestamp literal from a string or datetime."""
    return F.lit(str(value)).cast("timestamp_ntz")


def parse_integer_sql(expr: str, dtype: str = "BIGINT") -> str:
    """The same parsing rule as ``parse_integer``, as DuckDB SQL, for the reference statements."""
    stripped = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({stripped}, '-?[0-9]+') THEN TRY_CAST({stripped} AS {dtype}) END)"
