"""Streaming jobs for incoming images. Results are independent of arrival order and micro-batch boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.functions.draws import random_sort_key
from evenkeel.functions.levels import levels
from evenkeel.functions.scores import OUTCOMES, sum_confusion_counts
from evenkeel.functions.vectors import is_valid_vector
from evenkeel.operators.balancing import matching_quota, stratum_counts
from evenkeel.operators.joins import LookupTable
from evenkeel.operators.pools import pool_counts_agg, build_tuning_pool
from evenkeel.operators.sampling import compute_exact_cutoffs
from evenkeel.operators.scoring import logits_to_predictions, make_head_scorer
from evenkeel.session import cached, checkpoint, run_concurrently
from evenkeel.sources.catalog import read_manifests, read_table
from evenkeel.sources.folders import resolve_output_folder
from evenkeel.sources.stored import StoredTable
from evenkeel.streaming.increments import (
    N_MICRO_BATCHES,
    process_available_batches,
    upsert_aggregates,
    read_table_stream,
)
from evenkeel.study import MATCHING_FEATURES, MATCHING_SEED, SPLIT_COLUMN

__all__ = ["stream_stratum_quotas", "stream_balanced_controls", "stream_score_images"]


def stream_stratum_quotas(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = MATCHING_FEATURES,
    n_increments: int = N_MICRO_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the pool's stratum counts and 1:1 matching ``quotas`` as cases and controls arrive.

    ``shortfall`` is the number of missing controls. The streaming state holds one row per split and stratum.
    """
    out_path = resolve_output_folder(spark, out_dir, "stream_stratum_quotas")
    cases = read_table_stream(spark, data_dir, "case_manifest", out_path, n_increments)
    controls = read_table_stream(
        spark, data_dir, "control_manifest", out_path, n_increments
    )
    quotas = (
        stratum_counts(build_tuning_pool(cases, controls), features, [SPLIT_COLUMN])
        .withColumn("quota", matching_quota(1))
        .withColumn("shortfall", F.expr("n_cases - quota"))
    )
    return upsert_aggregates(
        quotas,
        out_path,
        StoredTable(spark, f"{out_path}/quotas", key=[SPLIT_COLUMN, *features]),
    )


def stream_balanced_controls(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = MATCHING_FEATURES,
    seed: int = MATCHING_SEED,
    n_increments: int = N_MICRO_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain a matched control ``sample`` for a fixed set of cases as controls arrive.

    The sample holds the controls with the lowest random sort keys in each stratum, so it always equals the result of
    ``balance_controls`` on all controls seen so far. ``cutoffs`` stores the highest sampled key of each stratum that has
    met its quota, which filters out most incoming rows early. Each micro-batch writes only the newly sampled controls
    and, with ``is_member`` set to false, the controls they evict.
    """
    out_path = resolve_output_folder(spark, out_dir, "stream_balanced_controls")
    stratum = list(features)
    sample = StoredTable(spark, f"{out_path}/sample", ["row_id"])
    cutoffs = StoredTable(spark, f"{out_path}/cutoffs", stratum)
    cases = read_table(spark, data_dir, "case_manifest").withColumns(levels(features))
    quotas = checkpoint(cases.groupBy(stratum).agg(F.count("*").alias("quota")))
    sort_key = random_sort_key(seed, "row_id")

    def read_sample() -> DataFrame:
        return sample.read().filter("is_member").select(*stratum, "row_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_cutoffs = (
            cutoffs.read()
            if cutoffs.exists()
            else quotas.selectExpr(*stratum, "bigint(NULL) AS cutoff")
        )
        incoming = batch_df.withColumns(levels(features)).select(*stratum, "row_id")
        incoming = LookupTable(
            quotas.join(prev_cutoffs, stratum, "left"), stratum
        ).attach(incoming)
        eligible = incoming.filter(
            F.isnull("cutoff") | (sort_key < F.col("cutoff"))
        ).select(*stratum, "row_id")
        eligible = LookupTable(eligible.distinct(), ["row_id"])
        candidates = eligible.table.withColumn("was_member", F.lit(False))
        if sample.exists():
            existing = LookupTable(
                eligible.table.select(stratum).distinct(), stratum
            ).attach(read_sample(), "semi")
            new_candidates = candidates.join(
                eligible.attach(existing, "semi"), "row_id", "anti"
            )
            candidates = new_candidates.unionByName(
                existing.withColumn("was_member", F.lit(True))
            )
        with cached(candidates.withColumn("ticket", sort_key)) as candidates:
            new_cutoffs = LookupTable(
                compute_exact_cutoffs(candidates, quotas, stratum), stratum
            )
            flagged = new_cutoffs.attach(candidates, "left").selectExpr(
                "*", "cutoff IS NULL OR ticket <= cutoff AS is_member"
            )
            sample.append(
                flagged.filter("NOT is_member <=> was_member").select(
                    *stratum, "row_id", "is_member"
                ),
                batch_id,
            )
            # Commit the cutoffs after the sample. Stale cutoffs are safe: they only let more rows through the filter.
            cutoffs.append(new_cutoffs.table, batch_id)

    process_available_batches(
        read_table_stream(spark, data_dir, "control_manifest", out_path, n_increments),
        out_path,
        process_batch,
    )
    return read_sample()


def stream_score_images(
    spark: SparkSession,
    data_dir: str,
    *,
    n_increments: int = N_MICRO_BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Score incoming feature vectors with the saved classifiers and maintain ``confusion`` counts per split.

    Each score is appended to ``scores`` exactly once, and counted once per pool row that references its image.
    Invalid vectors are written to ``quarantine``.
    """
    out_path = resolve_output_folder(spark, out_dir, "stream_score_images")
    scores = StoredTable(spark, f"{out_path}/scores")
    confusion = StoredTable(spark, f"{out_path}/confusion")
    quarantine = StoredTable(spark, f"{out_path}/quarantine")
    score = make_head_scorer(read_table(spark, data_dir, "model_heads"))
    # Grouping only by image leaves the cached pool partitioned on the join key that every micro-batch uses.
    pool_counts = (
        build_tuning_pool(*read_manifests(spark, data_dir))
        .groupBy("png_path")
        .agg(pool_counts_agg().alias("pools"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid = batch_df.filter(is_valid_vector())
        matched = (
            valid.join(pool_counts, "png_path")
            .select("features", F.inline("pools"))
            .filter("n_rows > 0")
        )
        outcomes = (
            f"IF({condition}, n_rows, 0) AS {name}"
            for name, condition in OUTCOMES.items()
        )
        counts = score(matched).selectExpr("model_name", SPLIT_COLUMN, *outcomes)
        if confusion.exists():
            counts = counts.unionByName(confusion.read())
        run_concurrently(
            spark,
            lambda: scores.append(logits_to_predictions(score(valid)), batch_id),
            lambda: quarantine.append(batch_df.filter(~is_valid_vector()), batch_id),
            lambda: confusion.replace(
                counts.groupBy("model_name", SPLIT_COLUMN).agg(*sum_confusion_counts()),
                batch_id,
            ),
        )

    with cached(pool_counts):
        process_available_batches(
            read_table_stream(
                spark, data_dir, "image_features", out_path, n_increments
            ),
            out_path,
            process_batch,
        )
    return confusion.read()
