"""Expressions on an image's ``features`` vector. They avoid lambda functions, which Spark codegen does not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenkeel.study import VECTOR_SIZE


def is_valid_vector(size: int = VECTOR_SIZE) -> Column:
    """Check that ``features`` consists of exactly ``size`` finite numbers. The result is never null."""
    # array_contains returns null if there is no match and the array has a null element, so those arrays fail too.
    has_non_finite = " OR ".join(
        f"array_contains(features, float('{x}'))"
        for x in ("NaN", "Infinity", "-Infinity")
    )
    return F.expr(
        f"coalesce(size(features) = {size} AND NOT ({has_non_finite}), false)"
    )


def linear_logit(size: int = VECTOR_SIZE) -> Column:
    """Return the dot product of ``weights`` and ``features`` plus ``bias``, in double precision."""
    return F.expr(
        " + ".join(
            f"weights[{index}] * double(features[{index}])" for index in range(size)
        )
        + " + bias"
    )
