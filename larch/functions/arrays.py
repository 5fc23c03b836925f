"""Array and map column builders (higher-order functions, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_doubles(arr: Column) -> Column:
    return F.transform(arr, lambda x: x.cast("double"))


def euclidean_norm(arr: Column) -> Column:
    """Square root of the sum of squared elements, in double; empty gives 0."""
    squares = F.aggregate(as_doubles(arr), F.lit(0.0), lambda acc, x: acc + x * x)
    return F.sqrt(squares)


def scale(arr: Column, factor: float) -> Column:
    return F.transform(as_doubles(arr), lambda x: x * F.lit(float(factor)))


def vector_add(a: Column, b: Column) -> Column:
    """Element-wise sum; unequal lengths give nulls for the missing positions."""
    return F.zip_with(a, b, lambda x, y: x + y)


def array_product(arr: Column) -> Column:
    return F.aggregate(as_doubles(arr), F.lit(1.0), lambda acc, x: acc * x)


def array_sum(arr: Column) -> Column:
    return F.aggregate(as_doubles(arr), F.lit(0.0), lambda acc, x: acc + x)


def counts_lookup(m: Column, key: Column | str, default: int = 0) -> Column:
    """Value of ``key`` in map ``m``, or ``default`` when absent."""
    k = F.lit(key) if isinstance(key, str) else key
    return F.coalesce(F.try_element_at(m, k), F.lit(default))


def map_set(m: Column, key: str, value: Column) -> Column:
    """``m`` with ``key`` set to ``value`` (replacing any old entry)."""
    kept = F.map_filter(m, lambda k, v: k != F.lit(key))
    return F.map_concat(kept, F.create_map(F.lit(key), value))
