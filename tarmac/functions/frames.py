"""Compute costly columns once per row.

Catalyst substitutes an aliased expression into every filter and projection
that refers to it (filter push-down through projections, inferred filters on
generators). For cheap arithmetic that is harmless; for WKT parsing and arrays
of segments it means the same text is parsed again at each reference, and the
plan grows with every use.

A generator is a boundary the optimizer does not inline through: a filter on a
generator's output stays above it. ``with_columns_once`` therefore emits the
new columns from ``inline_outer`` over a one-element array, so they are
computed exactly once and later expressions refer to them by name. The
``outer`` form matters: for a plain ``inline`` the optimizer infers a
``size(...) > 0`` filter that would recompute the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added, each evaluated once per row."""
    fields = [expr.alias(name) for name, expr in columns.items()]
    kept = [c for c in df.columns if c not in columns]
    return df.select(*kept, F.inline_outer(F.array(F.struct(*fields))))


def explode_cells(cells: Column) -> Column:
    """One row per cell of a cell array, without an inferred filter recomputing the array."""
    return F.explode_outer(cells)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
