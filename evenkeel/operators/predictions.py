"""Clean and audit the raw classifier output log, which may have duplicate or missing batches and invalid logits.

Rows with the same batch and item number are duplicates. To deduplicate them, consecutive items of a batch are packed
into array slots of a single row, where duplicates map to the same slot. Unlike a plain ``distinct``, this shrinks the
log before the shuffle and keeps batches together for downstream aggregations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.scores import is_finite
from evenkeel.operators.joins import LookupTable
from evenkeel.study import BATCH_KEY, MANIFEST_ROW_KEY, PHASE_KEY, TRAINING_KEY

N_SLOTS = 16

# Represent a batch's items as a bitmap of 64-bit words.
ITEM_WORD_INDEX = "item_num DIV 64"
ITEM_BITMASK = "shiftleft(1L, int(item_num % 64))"


def pack_outputs(
    predictions: DataFrame, value_cols: Sequence[str], shared_cols: Sequence[str] = ()
) -> DataFrame:
    """Pack outputs into one row per batch, ``first_item`` and ``shared_cols``, which should rarely vary in a batch.

    Each of ``value_cols`` becomes an array indexed by slot. The first column must never be null, since null marks an
    empty slot. ``case_slots`` stores the labels as a bitmask.
    """

    def pivot_to_array(name: str) -> Column:
        slots = ", ".join(
            f"max({name}) FILTER (WHERE slot = {slot})" for slot in range(N_SLOTS)
        )
        return F.expr(f"array({slots}) AS {name}")

    return (
        predictions.withColumn("slot", F.expr(f"int(pmod(item_num, {N_SLOTS}))"))
        .groupBy(*BATCH_KEY, *shared_cols, F.expr("item_num - slot AS first_item"))
        .agg(
            F.expr("bit_or(shiftleft(label, slot)) AS case_slots"),
            *map(pivot_to_array, value_cols),
        )
    )


def unpack_outputs(
    packed: DataFrame, value_cols: Sequence[str], shared_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-empty slot, with its batch, ``item_num``, ``label``, and value and shared columns."""
    return (
        packed.selectExpr("*", f"explode(sequence(0, {N_SLOTS - 1})) AS slot")
        .filter(f"{value_cols[0]}[slot] IS NOT NULL")
        .selectExpr(
            *BATCH_KEY,
            "first_item + slot AS item_num",
            "int(getbit(case_slots, slot)) AS label",
            *(f"{name}[slot] AS {name}" for name in value_cols),
            *shared_cols,
        )
    )


def deduplicate_outputs(predictions: DataFrame, *value_cols: str) -> DataFrame:
    """Deduplicate outputs by batch and ``item_num``, keeping ``label`` and ``value_cols``."""
    return unpack_outputs(pack_outputs(predictions, value_cols), value_cols)


def get_valid_outputs(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the deduplicated outputs with a finite ``logit``, including any ``extra_cols``."""
    return deduplicate_outputs(
        predictions.filter(is_finite("logit")), "logit", *extra_cols
    )


def get_valid_packed_outputs(predictions: DataFrame) -> DataFrame:
    """Like ``get_valid_outputs``, but packed: ``logit`` and ``label`` are arrays, with null logits in empty slots."""
    labels = ", ".join(f"getbit(case_slots, {slot})" for slot in range(N_SLOTS))
    packed = pack_outputs(predictions.filter(is_finite("logit")), ["logit"])
    return packed.withColumn("label", F.expr(f"array({labels})"))


def get_invalid_outputs(predictions: DataFrame) -> DataFrame:
    """Return the distinct outputs whose logit is null, NaN or infinite."""
    return predictions.filter(F.isnull("logit") | ~is_finite("logit")).distinct()


def get_dataset_members(predictions: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the manifest rows used by each training and phase, deduplicated across epochs."""
    used_keys = (
        predictions.filter("row_id IS NOT NULL")
        .select(*TRAINING_KEY, "phase", *MANIFEST_ROW_KEY)
        .distinct()
    )
    return used_keys.join(manifest, list(MANIFEST_ROW_KEY))


def audit_predictions(predictions: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count distinct rows, duplicates, invalid logits, rows with no manifest match and missing batches per training.

    The log is joined only to the few keys missing from the manifests, and distinct items are counted with bitmaps.
    """
    unmatched_keys = (
        predictions.select(*MANIFEST_ROW_KEY)
        .distinct()
        .join(manifest, list(MANIFEST_ROW_KEY), "anti")
    )
    flagged = LookupTable(
        unmatched_keys.withColumn("is_unknown", F.lit(True)), MANIFEST_ROW_KEY
    ).attach(predictions, "left")
    conditions = {
        "n_rows": "true",
        "n_bad_logits": "is_finite IS NOT TRUE",
        "n_unmatched": "is_unknown",
    }
    counts = (
        F.expr(f"bit_count(bit_or(IF({cond}, item_bit, 0))) AS {name}")
        for name, cond in conditions.items()
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("n_rows", "n_repeats", "n_bad_logits", "n_unmatched")
    ]
    return (
        flagged.withColumns(
            {"item_bit": F.expr(ITEM_BITMASK), "is_finite": is_finite("logit")}
        )
        .groupBy(*BATCH_KEY, F.expr(ITEM_WORD_INDEX))
        .agg(F.count("*").alias("n_logged"), *counts)
        .withColumn("n_repeats", F.expr("n_logged - n_rows"))
        .groupBy(*BATCH_KEY)
        .agg(*sums)
        .groupBy(*PHASE_KEY)
        .agg(*sums, F.expr("max(batch_num) - count(*) + 1 AS n_lost_batches"))
        .groupBy(*TRAINING_KEY)
        .agg(
            *sums,
            F.expr("sum(n_lost_batches) AS n_lost_batches"),
            F.expr("any(phase = 'test') AS has_closing"),
        )
    )
