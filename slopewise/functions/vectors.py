"""Vector arithmetic on ``array<double>`` columns.

Operations on two vectors are element-wise and truncate to the shorter one. Null vectors and null elements propagate.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    least,
    lit,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from slopewise.functions.columns import ColumnOrName


def _zip_with_shortest(
    v: ColumnOrName, w: ColumnOrName, combine: Callable[[Column, Column], Column]
) -> Column:
    return F.slice(zip_with(v, w, combine), 1, least(array_size(v), array_size(w)))


def add(v: ColumnOrName, w: ColumnOrName) -> Column:
    """Compute ``v + w``."""
    return _zip_with_shortest(v, w, lambda a, b: a + b)


def subtract(v: ColumnOrName, w: ColumnOrName) -> Column:
    """Compute ``v - w``."""
    return _zip_with_shortest(v, w, lambda a, b: a - b)


def multiply_scalar(v: ColumnOrName, scalar: float) -> Column:
    """Compute ``v * scalar``, or equivalently ``scalar * v``."""
    return transform(v, lambda x: x * scalar)


def over(v: ColumnOrName, scalar: float) -> Column:
    """Compute ``v / scalar``. Division by zero produces null elements."""
    return transform(v, lambda x: try_divide(x, lit(scalar)))


def add_scalar(v: ColumnOrName, scalar: float) -> Column:
    """Compute ``v + scalar``."""
    return transform(v, lambda x: x + scalar)


def subtract_scalar(v: ColumnOrName, scalar: float) -> Column:
    """Compute ``v - scalar``."""
    return transform(v, lambda x: x - scalar)


def subtract_from_scalar(scalar: float, v: ColumnOrName) -> Column:
    """Compute ``scalar - v``."""
    return transform(v, lambda x: scalar - x)


def total(v: ColumnOrName) -> Column:
    """Compute the sum of the elements."""
    return aggregate(v, lit(0.0), lambda acc, x: acc + x)


def mean(v: ColumnOrName) -> Column:
    """Compute the mean of the elements, or return null for an empty vector."""
    return try_divide(total(v), array_size(v))


def dot(v: ColumnOrName, w: ColumnOrName) -> Column:
    """Compute the dot product."""
    return total(_zip_with_shortest(v, w, lambda a, b: a * b))


def norm(v: ColumnOrName) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(aggregate(v, lit(0.0), lambda acc, x: acc + x * x))
