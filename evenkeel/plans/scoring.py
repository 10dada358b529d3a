"""Jobs that score image feature vectors with the saved classifiers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.operators.pools import HAS_MASKS, IN_TUNING, union_manifests
from evenkeel.operators.roc import compute_binary_metrics
from evenkeel.operators.scoring import (
    Model,
    logits_to_predictions,
    make_head_scorer,
    score_with_models,
    join_feature_vectors,
)
from evenkeel.sources.catalog import read_manifests, read_table
from evenkeel.sources.folders import resolve_output_folder
from evenkeel.sources.stored import StoredTable
from evenkeel.study import METRICS, SPLIT_COLUMN

__all__ = ["score_images", "evaluate_saved_heads"]


def score_images(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Mapping[str, Model] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score every feature vector with each saved linear classifier, or with ``models`` if provided.

    Rows with an invalid vector are retained with null results. Writes ``scores``, partitioned by model name.
    """
    features_df = read_table(spark, data_dir, "image_features")
    if models:
        scored_df = score_with_models(features_df, models)
    else:
        scored_df = features_df.transform(
            make_head_scorer(read_table(spark, data_dir, "model_heads"))
        )
    output_path = resolve_output_folder(spark, out_dir, "score_images")
    scores_table = StoredTable(
        spark, f"{output_path}/scores", partition_by=["model_name"]
    ).replace(logits_to_predictions(scored_df))
    # Spark reads an empty-string partition value back as null.
    return scores_table.read().fillna("", "model_name")


def evaluate_saved_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved classifiers on the tuning and full test pools, to show the effect of class balance."""
    test_df = union_manifests(*read_manifests(spark, data_dir)).filter(
        f"{SPLIT_COLUMN} = 'test' AND {HAS_MASKS}"
    )
    scored_df = (
        join_feature_vectors(test_df, read_table(spark, data_dir, "image_features"))
        .transform(make_head_scorer(read_table(spark, data_dir, "model_heads")))
        .selectExpr(
            "*",
            f"explode(IF({IN_TUNING}, array('all', 'tuning'), array('all'))) AS population",
        )
        .withColumn("group_size", F.lit(test_df.count()))
    )
    group_cols = ["model_name", "population"]
    return compute_binary_metrics(scored_df, group_cols).select(
        *group_cols, "n_cases", "n_controls", *METRICS
    )
