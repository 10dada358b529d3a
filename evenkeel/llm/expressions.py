"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """Split text into words on whitespace. Java regexes treat only the six ASCII whitespace characters as such."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def assign_fold(doc_id: Column, n_folds: int) -> Column:
    """Assign a deterministic fold for holdout splits: the CRC-32 of the id's decimal string, modulo ``n_folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n_folds


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it for every element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as columns. Downstream filters on them do not re-evaluate the struct."""
    fields = F.inline(F.array(struct))
    passthrough_columns = df.drop(*df.select(fields).columns).columns
    return df.select(*map(column, passthrough_columns), fields)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots and backticks."""
    return F.col(f"`{name.replace('`', '``')}`")
