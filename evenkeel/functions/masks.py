"""Expressions for resolving the masked variants of an image.

A manifest row lists its mask factors as ``[0.0, 1.0]`` and one path per factor, delimited by ``$``. Factors are
compared as strings, so ``0`` does not match ``0.0``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STORE_ANCHOR = "/data/images"
UNRESOLVED_PATH = "CAUGHT_ERROR"


def parse_mask_factors(col_name: str = "masked_factors") -> Column:
    """Parse the factor list into an array of strings, removing brackets and spaces."""
    return F.split(F.translate(col_name, "[] ", ""), ",")


def parse_masked_paths(col_name: str = "masked_png_paths") -> Column:
    """Split the path list without trimming. Empty entries are kept so that positions stay aligned with the factors."""
    return F.split(col_name, r"\$")


def mask_position(mask_key: str | Column, factors: Column) -> Column:
    """Return the zero-based index of the first factor matching a key such as ``0_0``, or null if there is none."""
    factor = F.replace(F.lit(mask_key), F.lit("_"), F.lit("."))
    return F.nullifzero(F.array_position(factors, factor)).cast("int") - 1


def replace_path_root(path: Column, root: str) -> Column:
    """Replace the prefix before the first ``/data/images`` with ``root``. Non-matching paths are unchanged."""
    escaped_root = root.replace("\\", "\\\\").replace("$", r"\$")
    return F.regexp_replace(
        path, f"(?s)^.*?{STORE_ANCHOR}", escaped_root + STORE_ANCHOR
    )


def target_path(mask_key: str, root: str) -> Column:
    """Return a mask's path rebased onto ``root``, or null if the factor is missing or the path list is too short."""
    return replace_path_root(
        F.get(parse_masked_paths(), mask_position(mask_key, parse_mask_factors())), root
    )
