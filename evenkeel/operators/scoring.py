"""Score feature vectors with saved classifiers."""

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.scores import sigmoid
from evenkeel.functions.vectors import linear_logit, is_valid_vector
from evenkeel.operators.joins import LookupTable, salted_inner_join
from evenkeel.operators.ordering import with_row_numbers

MAX_INLINED_HEADS = 256

Model = Callable[[np.ndarray], np.ndarray]


def join_feature_vectors(manifest: DataFrame, features: DataFrame) -> DataFrame:
    """Join each manifest row to its image's ``features`` vector, dropping rows without a valid one."""
    return salted_inner_join(manifest, features.where(is_valid_vector()), ["png_path"])


def make_head_scorer(heads: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that emits each row once per linear head, with ``model_name`` and ``logit``.

    Invalid vectors get a null logit. Up to ``MAX_INLINED_HEADS`` heads are inlined in the query plan as literals;
    larger sets are numbered and joined.
    """
    heads = heads.select("model_name", "weights", "bias")
    json_rows = heads.selectExpr("to_json(struct(*))").take(MAX_INLINED_HEADS + 1)
    head_lookup = None
    if len(json_rows) > MAX_INLINED_HEADS:
        head_lookup = LookupTable(
            with_row_numbers(heads, [], ["model_name"], "_head"), ["_head"]
        )

    def score(df: DataFrame) -> DataFrame:
        df = df.withColumn("_usable", is_valid_vector())
        if head_lookup:
            with_heads = head_lookup.attach(
                df.selectExpr(
                    "*", f"explode(sequence(1L, {head_lookup.n_rows})) AS _head"
                )
            )
        else:
            heads_json = F.lit(f"[{','.join(text for (text,) in json_rows)}]")
            with_heads = df.select(
                "*",
                F.inline(
                    F.from_json(heads_json, f"array<{heads.schema.simpleString()}>")
                ),
            )
        scored = with_heads.withColumn(
            "logit", F.when(F.col("_usable"), linear_logit())
        )
        return scored.drop("_usable", "_head", "weights", "bias")

    return score


def score_with_models(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score rows like ``make_head_scorer``, using arbitrary named models that map a matrix of row vectors to logits."""

    def predict_logits(vectors: pd.Series) -> pd.Series:
        valid_mask = vectors.notna()
        scores = np.empty((len(vectors), len(models)))
        if valid_mask.any():
            matrix = np.stack(vectors[valid_mask].to_numpy(), dtype=np.float64)
            scores[valid_mask] = np.column_stack(
                [model(matrix) for model in models.values()]
            )
        return pd.Series(
            [row if is_valid else None for row, is_valid in zip(scores, valid_mask)],
            dtype=object,
        )

    all_logits = F.pandas_udf(predict_logits, "array<double>")(
        F.when(is_valid_vector(), F.col("features"))
    )
    return (
        df.withColumn("_logits", all_logits)
        .select("*", F.posexplode(F.lit(list(models))).alias("_index", "model_name"))
        .withColumn("logit", F.get("_logits", "_index"))
        .drop("_logits", "_index")
    )


def logits_to_predictions(scored: DataFrame) -> DataFrame:
    """Select ``model_name``, ``png_path`` and ``logit``, and derive the ``probability`` and ``predicted`` class."""
    predicted = F.expr("int(logit > 0) AS predicted")
    return scored.select(
        "model_name", "png_path", "logit", sigmoid().alias("probability"), predicted
    )
