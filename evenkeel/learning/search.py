"""Bayesian hyperparameter search using a Gaussian process and upper confidence bound (UCB) acquisition."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.draws import bootstrap_seed, random_param

N_CANDIDATES = 1001
N_RATE_BINS = 128

# UCB exploration weight in standard deviations: the two-sided 99% critical value of the normal distribution.
UCB_KAPPA = 2.576

# Candidate length scales (relative to the search ranges) and noise variances, selected by maximum marginal likelihood.
LENGTH_SCALES = (0.1, 0.25, 0.6)
NOISE_LEVELS = (1e-4, 1e-2, 0.3)


class Proposal(NamedTuple):
    """Proposed hyperparameter values, with their predicted score and its standard deviation."""

    values: list[float]
    expected_score: float
    score_std: float


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.linalg.norm(left[:, None] - right, axis=2)


def _matern_kernel(distances: np.ndarray, length_scale: float) -> np.ndarray:
    scaled = np.sqrt(5) * distances / length_scale
    return (1 + scaled + scaled**2 / 3) * np.exp(-scaled)


def propose(
    observed: ArrayLike,
    scores: ArrayLike,
    ranges: Sequence[tuple[float, float]],
    counts: ArrayLike = 1,
    excluded_indices: Sequence[int] = (),
) -> Proposal:
    """Return the unevaluated point with the highest upper confidence bound on a grid over ``ranges``.

    ``observed`` has one row of hyperparameter values per score, and ``counts`` is the number of results averaged into
    each score. Averaging can hide the original values, so ``excluded_indices`` lists grid points already evaluated.
    """
    low, high = np.array(ranges, float).T
    observed, scores = (np.asarray(observed) - low) / (high - low), np.asarray(scores)
    centre, scale = scores.mean(), scores.std() or 1.0
    targets = (scores - centre) / scale
    distances = _pairwise_distances(observed, observed)

    def build_covariance(length_scale: float, noise: float) -> np.ndarray:
        return _matern_kernel(distances, length_scale) + np.eye(
            len(observed)
        ) * noise / np.asarray(counts)

    def neg_log_likelihood(kernel_params: tuple[float, float]) -> float:
        covariance = build_covariance(*kernel_params)
        return (
            targets @ np.linalg.solve(covariance, targets)
            + np.linalg.slogdet(covariance)[1]
        )

    length_scale, noise = min(
        (
            (length_scale, noise)
            for length_scale in LENGTH_SCALES
            for noise in NOISE_LEVELS
        ),
        key=neg_log_likelihood,
    )
    axis = np.linspace(0, 1, max(round(N_CANDIDATES ** (1 / len(ranges))), 3))
    candidates = np.stack(np.meshgrid(*[axis] * len(ranges)), axis=-1).reshape(
        -1, len(ranges)
    )
    candidate_distances = _pairwise_distances(candidates, observed)
    cross_covariance = _matern_kernel(candidate_distances, length_scale)
    weights = cross_covariance @ np.linalg.inv(build_covariance(length_scale, noise))
    mean = weights @ targets
    std = np.sqrt(np.maximum(1 - (weights * cross_covariance).sum(axis=1), 0))

    is_new = candidate_distances.min(axis=1) > 0.5 / len(axis)
    best = np.lexsort(
        (
            mean + UCB_KAPPA * std,
            is_new,
            ~np.isin(np.arange(len(candidates)), excluded_indices),
        )
    )[-1]
    values = np.clip(low + candidates[best] * (high - low), low, high)
    return Proposal(
        values.tolist(), float(centre + scale * mean[best]), float(scale * std[best])
    )


def propose_learning_rates(scores: DataFrame, experiments: DataFrame) -> DataFrame:
    """Propose each experiment's next ``learning_rate`` from rows of ``model_name``, ``learning_rate`` and ``score``.

    Spark first aggregates the scores into a fixed number of learning rate bins, so each fit stays small regardless of
    log size. Out-of-range rates go into two overflow bins without being clipped. Each bin also records the candidates
    that match one of its rates, so they are not proposed again. Experiments without scores get a random rate.
    """
    normalised_rate = (
        "least(greatest((learning_rate - lr_low) / (lr_high - lr_low), -1), 2)"
    )
    rate_bin = f"floor({normalised_rate} * {N_RATE_BINS})"
    grid_pos = f"{normalised_rate} * {N_CANDIDATES - 1}"
    evaluated_indices = F.expr(
        f"collect_set(int(round({grid_pos}))) FILTER (WHERE abs({grid_pos} - round({grid_pos})) < 0.001) AS taken"
    )
    bins = (
        scores.join(experiments, "model_name")
        .withColumn(
            "bin", F.expr(f"greatest(-1, least({rate_bin}, {N_RATE_BINS + 1}))")
        )
        .groupBy("model_name", "lr_low", "lr_high", "bin")
        .agg(
            *map(
                F.expr,
                [
                    "avg(learning_rate) AS rate",
                    "avg(score) AS score",
                    "count(*) AS n_scores",
                ],
            ),
            evaluated_indices,
        )
    )

    def propose_rate(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, first_row = pdf.sort_values("bin"), pdf.iloc[0]
        ranges = [(first_row["lr_low"], first_row["lr_high"])]
        excluded_indices = np.concatenate(pdf["taken"].tolist())
        (rate,), expected_score, std = propose(
            pdf[["rate"]], pdf["score"], ranges, pdf["n_scores"], excluded_indices
        )
        return pd.DataFrame(
            [
                (
                    first_row["model_name"],
                    pdf["n_scores"].sum(),
                    rate,
                    expected_score,
                    std,
                )
            ]
        )

    schema = "model_name string, n_scores bigint, proposal double, expected_score double, score_std double"
    proposals = bins.groupBy("model_name").applyInPandas(propose_rate, schema)
    fallback = random_param(
        F.col("random_state"), "learning_rate", 1, F.col("lr_low"), F.col("lr_high")
    )
    return experiments.join(proposals, "model_name", "left").select(
        "model_name",
        F.coalesce("proposal", fallback).alias("learning_rate"),
        F.isnotnull("proposal").alias("guided"),
        F.zeroifnull("n_scores").alias("n_scores"),
        "expected_score",
        "score_std",
    )


def plan_trainings(experiments: DataFrame) -> DataFrame:
    """Return one row per experiment, run and bootstrap, with its seed and learning rate (null for guided runs)."""
    seed = F.col("random_state")
    run_num = F.col("run_num")
    is_guided = run_num > F.col("n_random")
    rate = random_param(
        seed, "learning_rate", run_num, F.col("lr_low"), F.col("lr_high")
    )
    return (
        experiments.selectExpr(
            "*", "explode(sequence(1L, n_random + n_guided)) AS run_num"
        )
        .selectExpr("*", "explode(sequence(0L, n_bootstraps - 1)) AS boot_num")
        .select(
            "model_name",
            "run_num",
            "boot_num",
            is_guided.alias("guided"),
            F.when(~is_guided, rate).alias("learning_rate"),
            bootstrap_seed(seed, run_num, F.col("boot_num")).alias("boot_seed"),
        )
    )
