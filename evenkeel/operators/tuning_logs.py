"""Derive runs, best lines and best hyperparameter candidates from parsed tuning logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.functions.metric_names import merit
from evenkeel.functions.scores import is_finite
from evenkeel.operators.ordering import counter_block_id
from evenkeel.session import checkpoint
from evenkeel.sources.json_logs import (
    LOGGED_METRICS,
    logged_metric_sql,
    get_metric_by_name,
)

CANDIDATE_KEY = ("model_name", "params")
LOG_BLOCK_KEY = ["block", "model_name"]


def param(name: str) -> Column:
    """Return the value of ``name`` in ``params``, or null if it is missing."""
    return F.get(F.filter("params", lambda entry: entry["key"] == name), 0)[
        "value"
    ].alias(name)


def line_text_hash() -> Column:
    """Hash ``line_text`` so that duplicate lines can be detected without shuffling the full text."""
    return F.expr("unhex(sha2(line_text, 256)) AS digest")


def get_scored_lines(lines: DataFrame, experiments: DataFrame) -> DataFrame:
    """Return the valid tuning lines of known experiments whose monitored ``metric`` has a finite ``metric_value``."""
    return (
        lines.filter("is_valid AND NOT is_final")
        .join(experiments, "model_name")
        .withColumn("metric", F.expr("concat('val_', monitor_metric)"))
        .withColumn("metric_value", F.explode(F.array(get_metric_by_name("metric"))))
        .filter(is_finite("metric_value"))
    )


def select_best_lines(scored: DataFrame) -> DataFrame:
    """Select each experiment's best line from ``get_scored_lines``, breaking ties by lowest line number."""
    line = F.struct("line_no", "metric", "metric_value", "params")
    return (
        scored.groupBy("model_name")
        .agg(F.min_by(line, F.struct(-merit(), "line_no")).alias("best"))
        .select("model_name", "best.*")
    )


def deduplicate_scores(scored: DataFrame) -> DataFrame:
    """Deduplicate scored lines by text hash, keeping the lowest ``line_no``. Requires a ``digest`` column."""
    return scored.groupBy(*CANDIDATE_KEY, "metric", "metric_value", "digest").agg(
        F.min("line_no").alias("line_no")
    )


def aggregate_candidates(scored: DataFrame) -> DataFrame:
    """Aggregate the deduplicated scores with equal params, regardless of their position in the log."""
    return (
        deduplicate_scores(scored)
        .groupBy(*CANDIDATE_KEY, "metric")
        .agg(
            *map(
                F.expr,
                [
                    "min(line_no) AS first_line_no",
                    "count(*) AS n_lines",
                    "avg(metric_value) AS mean_value",
                ],
            )
        )
    )


def select_best_candidates(scored: DataFrame) -> DataFrame:
    """Select each experiment's candidate with the best mean, compared at nine decimals, and add ``n_candidates``."""
    candidate = F.struct("first_line_no", "n_lines", "mean_value", "params")
    sort_key = F.struct(-F.round(merit("mean_value"), 9), "first_line_no")
    return (
        aggregate_candidates(scored.select("*", line_text_hash()))
        .groupBy("model_name")
        .agg(
            F.min_by(candidate, sort_key).alias("best"),
            F.count("*").alias("n_candidates"),
        )
        .select("model_name", "best.*", "n_candidates")
    )


def extract_metric_values(lines: DataFrame) -> DataFrame:
    """Unpivot each experiment's distinct valid lines to one row per finite ``metric_value``."""
    return (
        lines.filter("is_valid")
        .select(
            "model_name",
            line_text_hash(),
            *(F.expr(logged_metric_sql(name)).alias(name) for name in LOGGED_METRICS),
        )
        .distinct()
        .unpivot("model_name", LOGGED_METRICS, "metric", "metric_value")
        .filter(is_finite("metric_value"))
    )


def _is_new_training(line: str, prev_line: str) -> str:
    """Return a SQL predicate: ``line`` is a tuning line that does not duplicate the previous valid line."""
    return f"(NOT {line}.is_final AND NOT {line}.digest <=> {prev_line}.digest)"


def _is_run_start(line: str, prev_line: str) -> str:
    """Return a SQL predicate: ``line`` is a tuning line that does not continue the previous valid line's run."""
    return f"(NOT {line}.is_final AND ({prev_line}.is_final IS NOT FALSE OR {line}.params != {prev_line}.params))"


def _count_within_blocks(lines: DataFrame) -> DataFrame:
    """Return valid lines with running ``trainings`` and ``runs`` counts per block, not counting its first line.

    ``run_start`` is the training count at the start of the line's run, or null if the run started at or before the
    block's first line.
    """
    block_window = Window.partitionBy(LOG_BLOCK_KEY).orderBy("line_no")
    return (
        lines.filter("is_valid")
        .select(
            "model_name",
            "line_no",
            F.struct("is_final", "params", line_text_hash()).alias("line"),
        )
        .withColumn("block", counter_block_id("line_no"))
        .withColumn("before", F.lag("line").over(block_window))
        .selectExpr(
            "* EXCEPT (before)",
            f"IF(before IS NULL, NULL, {_is_new_training('line', 'before')}) AS is_training",
            f"before IS NOT NULL AND {_is_run_start('line', 'before')} AS opens_run",
        )
        .withColumn("trainings", F.count_if("is_training").over(block_window))
        .withColumn("runs", F.count_if("opens_run").over(block_window))
        .withColumn(
            "run_start",
            F.max(F.expr("IF(opens_run, trainings, NULL)")).over(block_window),
        )
    )


def _compute_block_offsets(local_counts: DataFrame) -> DataFrame:
    """For each block's first line, compute whether it is a new training, and the log-wide counts and run start."""
    log_window = Window.partitionBy("model_name").orderBy("block")
    return (
        local_counts.groupBy(LOG_BLOCK_KEY)
        .agg(
            F.expr("min_by(line, line_no) AS head"),
            F.expr("max_by(line, line_no) AS tail"),
            *(F.max(name).alias(name) for name in ("trainings", "runs", "run_start")),
        )
        .withColumn("before", F.lag("tail").over(log_window))
        .withColumn("head_counts", F.expr(_is_new_training("head", "before")))
        .withColumn("head_opens", F.expr(_is_run_start("head", "before")))
        .withColumn(
            "trainings_at_head",
            F.expr("sum(trainings + int(head_counts))").over(log_window)
            - F.col("trainings"),
        )
        .withColumn(
            "runs_at_head",
            F.expr("sum(runs + int(head_opens))").over(log_window) - F.col("runs"),
        )
        .withColumn("own_start", F.expr("IF(head_opens, trainings_at_head, NULL)"))
        .withColumn(
            "latest_start",
            F.expr("max(coalesce(trainings_at_head + run_start, own_start))").over(
                log_window
            ),
        )
        .withColumn(
            "start_at_head",
            F.coalesce("own_start", F.lag("latest_start").over(log_window)),
        )
        .select(
            *LOG_BLOCK_KEY,
            "head_counts",
            "trainings_at_head",
            "runs_at_head",
            "start_at_head",
        )
    )


def assign_training_numbers(lines: DataFrame) -> DataFrame:
    """Assign ``run_num`` and ``boot_num`` to each tuning line. Consecutive lines with equal params form a run.

    A final line ends a run, and consecutive duplicates count once. Each log is split into blocks by line number and
    counted per block. A block's first line depends on the previous block, so it is resolved from the per-block
    summaries, which also provide the cumulative run and training offsets.
    """
    local_counts = checkpoint(_count_within_blocks(lines))
    return (
        local_counts.join(_compute_block_offsets(local_counts), LOG_BLOCK_KEY)
        .filter("coalesce(is_training, head_counts)")
        .selectExpr(
            "model_name",
            "line_no",
            "runs_at_head + runs AS run_num",
            "trainings - coalesce(run_start, start_at_head - trainings_at_head) AS boot_num",
            "line.params",
        )
    )
