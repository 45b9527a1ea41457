"""Column expressions for sentence embeddings stored as arrays."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendrank.functions.logic import is_true
from lendrank.functions.numeric import finite_or_null

# Added to the product of the norms so that a zero vector has similarity 0 instead of dividing by zero.
NORM_EPSILON = 1e-8


def dot_product(left: Column, right: Column) -> Column:
    """Compute the dot product in double precision; null if the dimensions differ or any element is null."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def cosine_similarity(left: Column, right: Column) -> Column:
    """Compute the cosine similarity; null unless both vectors are finite and have the same dimension."""
    norm_product = F.sqrt(dot_product(left, left)) * F.sqrt(dot_product(right, right))
    return finite_or_null(dot_product(left, right) / (norm_product + NORM_EPSILON))


def is_valid_vector(vector: Column, dimension: int) -> Column:
    """Check that the vector is non-zero and has exactly `dimension` elements, all finite."""
    # `array_contains` returns null if it finds no match and the array has a null, so this rejects both nulls and NaN.
    has_no_null_or_nan = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return is_true(
        (F.size(vector) == dimension)
        & has_no_null_or_nan
        & (finite_or_null(max_abs) > 0)
    )
