"""Double-precision vector arithmetic on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_nonzero(vector: Column | str) -> Column:
    """Check whether a vector has any non-zero element."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two vectors."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute the cosine similarity of two vectors; 0 if either is all zeros."""
    norm_product = F.sqrt(dot(left, left)) * F.sqrt(dot(right, right))
    return F.coalesce(F.try_divide(dot(left, right), norm_product), F.lit(0.0))


def unit(vector: Column | str) -> Column:
    """L2-normalize a non-zero vector."""
    # Compute the norm outside the lambda so it is not re-evaluated for every element.
    norms = F.array_repeat(F.sqrt(dot(vector, vector)), F.size(vector))
    return F.zip_with(vector, norms, lambda value, norm: value / norm)


def zeros(dimension: int) -> Column:
    """Return a zero vector of the given dimension."""
    return F.array_repeat(F.lit(0.0), dimension)
