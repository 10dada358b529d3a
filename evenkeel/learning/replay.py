"""Replay the logged mini-batches of many trainings in their original order.

Each step depends on the previous state, but a long training must not run in a single task. It is therefore split into
segments of bounded size (the ``leg`` column), which first run in parallel from the initial state. A segment is rerun if
its start state differs from the previous segment's end state. Gradient descent quickly becomes insensitive to its
starting point, so the segments usually converge within a few passes. Otherwise, the remaining segments are rerun once,
sequentially. In both cases the result matches a sequential replay, and the number of runs per segment is bounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.numpy_scores import sigmoid
from evenkeel.functions.scores import cross_entropy
from evenkeel.functions.vectors import linear_logit
from evenkeel.learning.linear import LinearHead
from evenkeel.operators.joins import LookupTable
from evenkeel.operators.ordering import counter_block_id, with_running_aggregates
from evenkeel.session import as_arrow_schema, checkpoint
from evenkeel.sources.scratch import ScratchFolder
from evenkeel.sources.stored import StoredTable
from evenkeel.study import EPOCH_KEY, TRAINING_KEY, VECTOR_SIZE

SEGMENT_ROWS = 500_000
BATCHES_PER_CHUNK = 256
STATE_TOLERANCE = 1e-12
MAX_REPEATED_PASSES = 3

SEGMENT_KEY = [*TRAINING_KEY, "leg"]
SEGMENT_KEY_SCHEMA = "model_name string, run_num bigint, boot_num bigint, leg bigint"

# A packed segment stores the epoch and size of each batch, plus all labels and feature vectors as bytes.
PACKED_SCHEMA = f"{SEGMENT_KEY_SCHEMA}, epochs array<bigint>, sizes array<bigint>, labels binary, features binary"
PROGRESS_SCHEMA = f"""{SEGMENT_KEY_SCHEMA}, start array<double>, epoch bigint, n_steps bigint, ends_leg boolean,
    state array<double>"""


class Objective(Protocol):
    """The per-batch update rule for a training, which is identified by its model name, run and bootstrap.

    The state is a flat array: the weights, the bias, then any optimiser state such as momentum. Segments may be
    rerun, so implementations must not keep state outside this array.
    """

    def initial_state(self, training_key: tuple) -> np.ndarray:
        """Return the state before the first step."""

    def step(
        self,
        training_key: tuple,
        step_num: int,
        state: np.ndarray,
        inputs: np.ndarray,
        labels: np.ndarray,
    ):
        """Return the state after batch ``step_num`` (zero-based). The last column of ``inputs`` is all ones."""


@dataclass(frozen=True)
class SgdObjective:
    """The default objective: zero initialisation, then one plain SGD step on each batch's mean cross-entropy."""

    learning_rate: float = 0.01

    def initial_state(self, training_key: tuple) -> np.ndarray:
        return np.zeros(VECTOR_SIZE + 1)

    def step(
        self,
        training_key: tuple,
        step_num: int,
        state: np.ndarray,
        inputs: np.ndarray,
        labels: np.ndarray,
    ):
        return state - self.learning_rate / len(labels) * (
            (sigmoid(inputs @ state) - labels) @ inputs
        )


def _with_chunk_index(rows: DataFrame) -> DataFrame:
    return rows.withColumn("stretch", F.expr(f"batch_num DIV {BATCHES_PER_CHUNK}"))


def plan_segments(batch_log: DataFrame, leg_rows: int = SEGMENT_ROWS) -> LookupTable:
    """Map each chunk of batches to its segment, omitting each training's first segment. Batches are never split."""
    preceding = (
        Window.partitionBy(*TRAINING_KEY)
        .orderBy("epoch", "stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_sizes = _with_chunk_index(batch_log).groupBy(*EPOCH_KEY, "stretch").count()
    segments = chunk_sizes.select(
        *EPOCH_KEY,
        "stretch",
        F.floor(F.sum("count").over(preceding) / leg_rows).alias("leg"),
    )
    return LookupTable(segments.filter("leg > 0"), [*EPOCH_KEY, "stretch"])


def replay(
    examples: DataFrame, segment_lookup: LookupTable, objective: Objective
) -> DataFrame:
    """Replay train ``examples``, returning cumulative ``n_steps``, ``weights`` and ``bias`` per training and epoch."""
    segments = (
        segment_lookup.attach(_with_chunk_index(examples), "left")
        .fillna(0, "leg")
        .select(
            F.xxhash64(*SEGMENT_KEY).alias("leg_hash"),
            *SEGMENT_KEY,
            "epoch",
            "batch_num",
            "item_num",
            "label",
            "features",
        )
        .groupBy("leg_hash", *SEGMENT_KEY)
        .applyInArrow(_pack_segment, PACKED_SCHEMA)
    )
    if segment_lookup.n_rows:
        with ScratchFolder(examples.sparkSession, "legs") as scratch:
            progress = _run_until_consistent(
                scratch.table(segments, partition_by=["leg"]), objective, scratch
            )
    else:
        progress = checkpoint(
            _run_segments(segments.withColumn("first_step", F.lit(0)), objective)
        )

    epochs = progress.groupBy(*EPOCH_KEY).agg(
        F.sum("n_steps").alias("n_steps"), F.max_by("state", "leg").alias("state")
    )
    return with_running_aggregates(
        epochs, TRAINING_KEY, ["epoch"], counter_block_id("epoch"), {"n_steps": "sum"}
    ).selectExpr(
        *EPOCH_KEY,
        "n_steps",
        f"slice(state, 1, {VECTOR_SIZE}) AS weights",
        f"state[{VECTOR_SIZE}] AS bias",
    )


def _run_until_consistent(
    segments: DataFrame, objective: Objective, scratch: ScratchFolder
) -> DataFrame:
    """Run the stored ``segments`` until each starts from its predecessor's end state, and return their progress."""
    preceding = (
        Window.partitionBy(*TRAINING_KEY)
        .orderBy("leg")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_step = F.zeroifnull(F.sum(F.size("sizes")).over(preceding)).alias(
        "first_step"
    )
    step_offsets = LookupTable(
        segments.select(*SEGMENT_KEY, first_step),
        SEGMENT_KEY,
        leg_nums=F.sort_array(F.collect_set("leg")),
    )
    segments = step_offsets.attach(segments)
    progress = checkpoint(_run_segments(segments, objective))
    for _ in range(MAX_REPEATED_PASSES):
        stale = LookupTable(_find_stale_segments(progress), SEGMENT_KEY)
        if not stale.n_rows:
            return progress
        recomputed = _run_segments(stale.attach(segments.filter("leg > 0")), objective)
        progress = checkpoint(stale.attach(progress, "anti").union(recomputed))

    first_stale = (
        _find_stale_segments(progress)
        .groupBy(*TRAINING_KEY)
        .agg(F.min("leg"), F.min_by("start", "leg"))
    )
    unconverged = LookupTable(
        first_stale.toDF(*TRAINING_KEY, "since", "start"),
        TRAINING_KEY,
        since=F.min("since"),
    )
    if not unconverged.n_rows:
        return progress
    converged = progress.join(
        unconverged.table.drop("start"), list(TRAINING_KEY), "left"
    ).filter("(leg >= since) IS NOT TRUE")
    results = StoredTable(segments.sparkSession, f"{scratch.path}/progress").append(
        converged.drop("since")
    )
    segment_nums = step_offsets.totals["leg_nums"]
    for segment_num in segment_nums[segment_nums.index(unconverged.totals["since"]) :]:
        segment_progress = checkpoint(
            _run_segments(
                unconverged.attach(segments.filter(f"leg = {segment_num}")).filter(
                    "leg >= since"
                ),
                objective,
            )
        )
        results.append(segment_progress)
        next_starts = unconverged.table.join(
            segment_progress.filter("ends_leg").select(*TRAINING_KEY, "state"),
            list(TRAINING_KEY),
            "left",
        )
        unconverged = LookupTable(
            next_starts.selectExpr(
                *TRAINING_KEY, "since", "coalesce(state, start) AS start"
            ),
            TRAINING_KEY,
        )
    return checkpoint(results.read())


def _pack_segment(rows: pa.Table) -> pa.Table:
    key = {name: rows[name][:1] for name in SEGMENT_KEY}
    rows = rows.drop_columns(SEGMENT_KEY).sort_by(
        [(name, "ascending") for name in ("epoch", "batch_num", "item_num")]
    )
    epochs = rows["epoch"].to_numpy()
    batch_nums = rows["batch_num"].to_numpy()
    batch_starts = np.r_[0, np.flatnonzero(np.diff(epochs) | np.diff(batch_nums)) + 1]
    packed = {
        "epochs": epochs[batch_starts],
        "sizes": np.diff(batch_starts, append=len(rows)),
        "labels": rows["label"].to_numpy().astype(np.int8).tobytes(),
        "features": pc.list_flatten(rows["features"]).to_numpy().tobytes(),
    }
    return pa.table(key | {name: [value] for name, value in packed.items()})


def _run_segments(segments: DataFrame, objective: Objective) -> DataFrame:
    """Run each packed segment from its ``start``, if present. Return the end ``state`` per segment and epoch."""
    schema = as_arrow_schema(PROGRESS_SCHEMA)

    def replay_segment(segment: dict) -> Iterator[dict]:
        labels = np.frombuffer(segment["labels"], np.int8).astype(np.float64)
        inputs = LinearHead().inputs(
            np.frombuffer(segment["features"], np.uint8).reshape(len(labels), -1)
        )
        training_key = tuple(segment[name] for name in TRAINING_KEY)
        offsets = [0, *np.cumsum(segment["sizes"]).tolist()]
        state = np.array(
            segment.setdefault("start", objective.initial_state(training_key).tolist()),
            np.float64,
        )
        for epoch, first_batch, n_steps in zip(
            *np.unique(segment["epochs"], return_index=True, return_counts=True)
        ):
            batch_bounds = pairwise(offsets[first_batch : first_batch + n_steps + 1])
            for step_num, (begin, end) in enumerate(
                batch_bounds, segment["first_step"] + first_batch
            ):
                state = objective.step(
                    training_key, step_num, state, inputs[begin:end], labels[begin:end]
                )
            ends_segment = epoch == segment["epochs"][-1]
            yield segment | {
                "epoch": epoch,
                "n_steps": n_steps,
                "ends_leg": ends_segment,
                "state": state.tolist(),
            }

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    row
                    for segment in batch.to_pylist()
                    for row in replay_segment(segment)
                ],
                schema,
            )

    return segments.mapInArrow(replay_partition, PROGRESS_SCHEMA)


def _find_stale_segments(progress: DataFrame) -> DataFrame:
    """Return segments that did not start from their predecessor's current end state, with that state as ``start``."""
    is_stale = f"exists(zip_with(start, handed_over, (a, b) -> a != b AND abs(a - b) > {STATE_TOLERANCE}), apart -> apart)"
    return (
        progress.filter("ends_leg")
        .withColumn(
            "handed_over",
            F.lag("state").over(Window.partitionBy(*TRAINING_KEY).orderBy("leg")),
        )
        .filter(is_stale)
        .selectExpr(*SEGMENT_KEY, "handed_over AS start")
    )


def with_validation_loss(epochs: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``val_loss`` to replayed ``epochs``: the average of the per-batch mean losses on their val ``examples``."""
    states = LookupTable(epochs, EPOCH_KEY)
    losses = (
        states.attach(examples)
        .withColumn("logit", linear_logit())
        .groupBy(*EPOCH_KEY, "batch_num")
        .agg(F.avg(cross_entropy()).alias("loss"))
        .groupBy(*EPOCH_KEY)
        .agg(F.avg("loss").alias("val_loss"))
    )
    return states.table.join(losses, list(EPOCH_KEY), "left")
