"""Column expressions for ratios, counts and vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """Return ``100 * numerator / denominator`` as an unrounded double, or null if ``denominator`` is 0.

    Multiplying first keeps integer percentages exact: 7 of 100 is 7.0, not 7.000000000000001.
    """
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)


def or_zero(name: str) -> Column:
    """Replace nulls with 0, preserving the column name. Useful for counts after an outer join."""
    return F.coalesce(name, F.lit(0)).alias(name)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two numeric arrays. For unit vectors this equals their cosine similarity."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def unit_vector(vector: Column) -> Column:
    """L2-normalise a numeric array and cast its elements to float. A zero vector stays zero."""

    def normalise(squared_norm: Column) -> Column:
        return F.transform(
            vector,
            lambda x: F.coalesce(F.try_divide(x, F.sqrt(squared_norm)), x).cast(
                "float"
            ),
        )

    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x, normalise)
