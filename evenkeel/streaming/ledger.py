"""Exactly-once counting of streamed classifier outputs, including arbitrarily late rows and duplicates.

A watermark would drop late rows, and deduplicating without one would keep every row in executor state indefinitely.
The ledger keeps this state in a stored table instead. Each entry covers up to 64 outputs of a model batch, with a
bitmask of those already counted, their summed loss and their confusion counts. The ledger is partitioned by the day
the outputs were logged, so a micro-batch reads only the affected partitions, regardless of the length of the history.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.scores import confusion_counts, cross_entropy, is_finite
from evenkeel.operators.predictions import ITEM_BITMASK, pack_outputs, unpack_outputs
from evenkeel.session import checkpoint_with_aggregates
from evenkeel.sources.stored import StoredTable
from evenkeel.study import BATCH_KEY

ENTRY_KEY = [*BATCH_KEY, "item_word", "hour_num"]


class Ledger:
    """The deduplication ledger at ``path``. Constructing it appends the new outputs in ``batch_df`` under ``batch_id``.

    The micro-batch is read once and packed into ``cells``. ``hours`` lists the hours it covers, since the Unix epoch.
    """

    def __init__(
        self, spark: SparkSession, path: str, batch_df: DataFrame, batch_id: int
    ):
        self._stored = StoredTable(spark, path, partition_by=["day_num"])
        outputs = batch_df.filter(is_finite("logit")).selectExpr(
            "*", "floor(unix_seconds(logged_at) / 3600) hour_num"
        )
        packed = pack_outputs(outputs, ["logit"], ["hour_num"]).selectExpr(
            "*", "first_item DIV 64 AS item_word"
        )
        self.cells, self._extent = checkpoint_with_aggregates(
            packed,
            hours=F.collect_set("hour_num"),
            first_run=F.min("run_num"),
            last_run=F.max("run_num"),
        )
        self.hours = self._extent["hours"]
        if not self._stored.has_batch(batch_id):
            entries = _build_new_entries(self._with_counted(self.cells)).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            )
            by_day = entries.withColumn(
                "day_num", F.floor(F.col("hour_num") / 24)
            ).hint("rebalance", "day_num")
            self._stored.append(by_day, batch_id)

    @property
    def days(self) -> set[int]:
        return {hour // 24 for hour in self.hours}

    def in_touched_runs(self) -> Column:
        """Return a pushdown predicate that lets a scan skip most rows of runs absent from the micro-batch."""
        return F.col("run_num").between(
            self._extent["first_run"], self._extent["last_run"]
        )

    def entries_of_days(self, days: Collection[int]) -> DataFrame:
        return self._stored.read().filter(isin_numbers("day_num", days))

    def entries_of_touched_hours(self) -> DataFrame:
        return self.entries_of_days(self.days).filter(
            isin_numbers("hour_num", self.hours)
        )

    def _with_counted(self, packed: DataFrame) -> DataFrame:
        """Add ``counted``, a bitmask of each row's already counted outputs. Duplicates share the original's logged hour."""
        if not self._stored.exists():
            return packed.withColumn("counted", F.lit(0))
        counted = (
            self.entries_of_touched_hours()
            .groupBy(ENTRY_KEY)
            .agg(F.bit_or("item_bits").alias("counted"))
        )
        return packed.join(counted, ENTRY_KEY, "left")


def isin_numbers(column: str, numbers: Collection[int]) -> Column:
    """Build an ``isin`` predicate in a single JVM call, regardless of the size of ``numbers``."""
    return F.expr(
        f"{column} IN ({', '.join(f'{number}L' for number in sorted(numbers))})"
        if numbers
        else "false"
    )


def _build_new_entries(packed: DataFrame) -> DataFrame:
    """Build ledger entries for the outputs in ``packed`` that are not yet set in the ``counted`` bitmask."""
    return (
        unpack_outputs(packed, ["logit"], ["item_word", "hour_num", "counted"])
        .filter(f"coalesce(counted, 0) & {ITEM_BITMASK} = 0")
        .groupBy(ENTRY_KEY)
        .agg(
            F.expr(f"bit_or({ITEM_BITMASK}) AS item_bits"),
            F.sum(cross_entropy()).alias("loss_sum"),
            *confusion_counts(),
        )
    )
