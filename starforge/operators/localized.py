"""Table-level Brazilian Portuguese typing, formatting and calendar attributes.

``parse_localized`` types text columns by a spec, ``format_localized`` renders
typed columns for export, and ``add_calendar`` adds the Portuguese calendar of
a date column. Each is one projection over built-in expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import localized as L

# Text forms understood per target kind.
PARSERS = {
    "number": L.parse_br_number,
    "money": L.parse_br_number,
    "decimal": L.parse_br_decimal,
    "date": L.parse_br_date,
    "timestamp": L.parse_br_timestamp,
}

FORMATTERS = {
    "integer": L.format_br_integer,
    "number": L.format_br_decimal,
    "money": L.format_br_money,
    "date": L.format_br_date,
    "time": L.format_br_time,
    "timestamp": L.format_br_timestamp,
}


def _apply(df: DataFrame, spec: Mapping[str, str], functions: Mapping) -> DataFrame:
    unknown = {k for k in spec.values() if k not in functions}
    if unknown:
        raise ValueError(f"unknown kinds {sorted(unknown)}; known: {sorted(functions)}")
    missing = [c for c in spec if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in input: {missing}")
    return df.select(*[functions[spec[c]](c).alias(c) if c in spec else F.col(c) for c in df.columns])


def parse_localized(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Type text columns ('number', 'money', 'decimal', 'date', 'timestamp'); malformed text -> NULL."""
    return _apply(df, types, PARSERS)


def format_localized(df: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Render columns as Brazilian text ('integer', 'number', 'money', 'date', 'time', 'timestamp')."""
    return _apply(df, formats, FORMATTERS)


def add_calendar(df: DataFrame, date_col: str, prefix: str = "") -> DataFrame:
    """Year, month, Portuguese month and day names and the Sunday-started week of a date column.

    Every added column is NULL where the date is NULL.
    """
    d = F.col(date_col)
    return df.select(
        "*",
        F.year(d).alias(f"{prefix}year"),
        F.month(d).alias(f"{prefix}month"),
        L.month_short(d).alias(f"{prefix}month_short"),
        L.month_long(d).alias(f"{prefix}month_long"),
        L.day_short(d).alias(f"{prefix}day_short"),
        L.day_long(d).alias(f"{prefix}day_long"),
        L.sunday_week(d).alias(f"{prefix}week"),
    )
