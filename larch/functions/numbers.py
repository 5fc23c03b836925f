"""Numeric column builders: banding, safe division, parity, powers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null so that statistics skip it, as pandas does."""
    return F.when(~F.isnan(c), c)


def safe_divide(numerator: Column, denominator: Column) -> tuple[Column, Column]:
    """Quotient (null on a zero divisor) and an error label column."""
    value = F.try_divide(numerator, denominator)
    error = F.when(denominator == 0, F.lit("division by zero"))
    return F.when(denominator != 0, value), error


def bands(value: Column, edges: Sequence[tuple[str, Column]], otherwise: Column) -> Column:
    """First matching ``(label, predicate)`` wins; ``otherwise`` for the rest."""
    expr = None
    for name, predicate in edges:
        expr = F.when(predicate, F.lit(name)) if expr is None else expr.when(predicate, F.lit(name))
    return expr.otherwise(otherwise) if expr is not None else otherwise


def rating_band(rating: Column) -> Column:
    """(4.3, 4.5] Average, (4.5, 4.8] Good, > 4.8 Excellent, else the rating as text.

    NaN and null give null.
    """
    r = nan_to_null(rating)
    labelled = bands(r, [
        ("Average", (r > 4.3) & (r <= 4.5)),
        ("Good", (r > 4.5) & (r <= 4.8)),
        ("Excellent", r > 4.8),
    ], r.cast("string"))
    return F.when(r.isNotNull(), labelled)


def size_band(n: Column, low: int = 1, small_below: int = 50, medium_to: int = 75,
              high: int = 100) -> Column:
    """'invalid' outside [low, high] or null; else small / medium / large."""
    return (F.when(n.isNull() | (n < low) | (n > high), F.lit("invalid"))
             .when(n < small_below, F.lit("small"))
             .when(n <= medium_to, F.lit("medium"))
             .otherwise(F.lit("large")))


def is_even(n: Column) -> Column:
    """Parity that also holds for negative numbers (Spark's % keeps the sign)."""
    return F.pmod(n, F.lit(2)) == 0


def raise_by_fraction(value: Column, fraction: float) -> Column:
    return value + value * F.lit(fraction)
