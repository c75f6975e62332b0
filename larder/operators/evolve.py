"""Additive schema evolution with backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RuleViolation(Exception):
    """Rows break a rule that must hold before a write."""


def evolve_and_backfill(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add each absent column from its expression; fill NULLs of present ones from it."""
    out = df
    for name, expr in columns.items():
        if name in out.columns:
            out = out.withColumn(name, F.coalesce(F.col(name), expr))
        else:
            out = out.withColumn(name, expr)
    return out


def require_not_null(df: DataFrame, columns: list[str]) -> None:
    """Raise when any of ``columns`` holds a NULL (one aggregation pass)."""
    if not columns:
        return
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = {c: row[c] for c in columns if row[c]}
    if bad:
        raise RuleViolation(f"NULL values in required columns: {bad}")
