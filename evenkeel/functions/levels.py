"""Categorical feature levels. Each level is a value's exact string form; nulls form a separate level."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_LEVEL = "nan"


def level(feature: str) -> Column:
    """Cast a feature to string, replacing null with ``nan``."""
    return F.coalesce(F.col(feature).cast("string"), F.lit(MISSING_LEVEL))


def levels(features: Sequence[str]) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that converts each feature to its level."""
    return {feature: level(feature) for feature in features}


def explode_features(features: Sequence[str]) -> Column:
    """Return a generator that unpivots features into rows of ``feature`` (name) and ``level`` (string or null)."""
    values = F.array(*(F.col(feature).cast("string") for feature in features))
    return F.inline(F.arrays_zip(F.lit(list(features)), values)).alias(
        "feature", "level"
    )


def in_slice(filters: Mapping[str, object]) -> Column:
    """Return a predicate matching all levels in ``filters``. They are compared as literals, so quotes are safe."""
    conditions = (
        level(feature) == (MISSING_LEVEL if value is None else str(value))
        for feature, value in filters.items()
    )
    return reduce(operator.and_, conditions, F.lit(True))


def slice_label(features: Sequence[str]) -> Column:
    """Build a stratum label for reports, such as ``tissueden == '2' and race == 'Asian'``."""
    return F.concat_ws(
        " and ",
        *(
            F.concat(F.lit(f"{name} == '"), level(name), F.lit("'"))
            for name in features
        ),
    )
