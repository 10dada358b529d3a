"""Feature extraction, fine-tuning and tuning jobs for a user-supplied pretrained network. No network is bundled."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from evenkeel import study
from evenkeel.functions.masks import target_path
from evenkeel.imaging import warps
from evenkeel.learning import sgd
from evenkeel.learning.image_model import ImageModel
from evenkeel.learning.onnx_network import OnnxNetwork
from evenkeel.learning.shards import ShardLayout, build_bootstrap_shards
from evenkeel.learning.sweep import Sweep, SweepSettings
from evenkeel.operators.bootstraps import plan_samples
from evenkeel.operators.images import map_images, resize_images
from evenkeel.operators.pools import collect_pool_counts, build_tuning_pool
from evenkeel.plans.images import read_listed_files
from evenkeel.session import cached, run_concurrently, create_small_dataframe
from evenkeel.sources.catalog import read_manifests, read_repartitioned
from evenkeel.sources.folders import resolve_output_folder
from evenkeel.sources.stored import StoredTable
from evenkeel.study import MANIFEST_ROW_KEY, MATCHING_FEATURES, SPLIT_COLUMN

__all__ = ["extract_backbone_features", "finetune_image_classifier", "image_sweep"]

# Maps a batch of normalised images in NCHW layout to their feature vectors and logits.
Network = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def extract_backbone_features(
    spark: SparkSession,
    data_dir: str,
    *,
    network: Network | str,
    size: tuple[int, int],
    batch_size: int = 256,
    out_dir: str | None = None,
) -> DataFrame:
    """Run batch inference on every stored image and write the feature vectors and logits to ``features``.

    ``network`` is an ONNX model path or a callable, and ``size`` is its input height and width. Rows for unreadable
    files are retained, with their ``status`` and null outputs.
    """
    if isinstance(network, str):
        network = OnnxNetwork(spark, network)

    def extract_features(
        pixels: np.ndarray, _rows: pa.RecordBatch
    ) -> dict[str, np.ndarray]:
        batches = np.split(pixels, range(batch_size, len(pixels), batch_size))
        outputs = (
            network(warps.normalise(warps.resize(warps.scale_pixels(batch), size)))
            for batch in batches
        )
        features, logits = zip(*outputs)
        return {
            "features": np.concatenate(features, dtype=np.float32),
            "logit": np.concatenate(logits, dtype=float),
        }

    files_df = read_repartitioned(spark, data_dir, "image_files").select(
        "file_path", "content"
    )
    features_df = map_images(
        files_df, extract_features, "features array<float>, logit double"
    )
    output_table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, out_dir, 'extract_backbone_features')}/features",
    )
    return output_table.replace(
        features_df.select("file_path", "status", "features", "logit")
    ).read()


def _read_examples(
    spark: SparkSession, data_dir: str, size: tuple[int, int], mask_key: str, root: str
) -> DataFrame:
    """Return the pool rows that have a readable image, with the columns needed for sampling and training."""
    pool_df = build_tuning_pool(*read_manifests(spark, data_dir))
    targets_df = pool_df.select(
        *MANIFEST_ROW_KEY,
        SPLIT_COLUMN,
        *MATCHING_FEATURES,
        target_path(mask_key, root).alias("target_path"),
    )
    return resize_images(read_listed_files(targets_df, data_dir), size).drop(
        "target_path"
    )


def finetune_image_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ImageModel,
    balanced: bool = True,
    seed: int = study.STUDY_SEED,
    n_bootstraps: int = study.N_BOOTSTRAPS,
    n_epochs: int = study.N_EPOCHS,
    learning_rate: float = 0.01,
    batch_size: int = study.BATCH_SIZE,
    n_workers: int = study.N_WORKERS,
    monitor: str = "loss",
    mask_key: str = study.MASK_KEY,
    root: str = study.STORE_ROOT,
    out_dir: str | None = None,
) -> DataFrame:
    """Fine-tune ``model`` on each bootstrap sample, with new image augmentations in every epoch.

    Samples are drawn from the pool rows that have a readable image. All bootstraps train in parallel, each on
    ``n_workers`` workers. Writes each bootstrap's best weights and validation history to ``checkpoints``. Returns one
    row per bootstrap, with the validation and test metrics of its checkpoint.
    """
    samples = plan_samples(seed, 1, n_bootstraps, balanced)
    params = {"learning_rate": learning_rate}
    configs = [
        sgd.TrainingConfig(
            spec.set_id, params, n_epochs, batch_size, spec.seed, monitor
        )
        for spec in samples
    ]
    with cached(
        _read_examples(spark, data_dir, model.size, mask_key, root)
    ) as examples_df:
        dataset = build_bootstrap_shards(
            examples_df,
            collect_pool_counts(examples_df),
            samples,
            study.SPLITS,
            ShardLayout(model.shard_rows, n_workers),
        )
    with dataset:
        fits = sgd.fit(dataset, configs, model)
        val_metrics, test_metrics = run_concurrently(
            spark,
            *(
                partial(sgd.closing_metrics, dataset, split, fits, model)
                for split in ("val", "test")
            ),
        )

    rows = [
        (
            boot_num,
            fit.best_epoch,
            fit.weights,
            fit.history,
            *val.values(),
            *test.values(),
        )
        for boot_num, (fit, val, test) in enumerate(
            zip(fits, val_metrics, test_metrics)
        )
    ]
    metrics_ddl = ", ".join(
        f"{name} double" for name in [*val_metrics[0], *test_metrics[0]]
    )
    schema = f"boot_num long, best_epoch long, weights array<double>, history array<map<string, double>>, {metrics_ddl}"
    output_table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, out_dir, 'finetune_image_classifier')}/checkpoints",
    )
    return (
        output_table.replace(create_small_dataframe(spark, rows, schema))
        .read()
        .drop("weights", "history")
    )


def image_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ImageModel,
    root: str = study.STORE_ROOT,
    conclude: bool = False,
    out_dir: str | None = None,
    **settings,
) -> DataFrame:
    """Run the full hyperparameter sweep on images, fine-tuning ``model`` with augmentation in every training run.

    ``settings``, ``conclude``, resume behaviour and the return value are the same as for ``sweep``.
    """
    sweep_settings = SweepSettings(**settings)
    with cached(
        _read_examples(spark, data_dir, model.size, sweep_settings.mask_key, root)
    ) as examples_df:
        sweep = Sweep(
            examples_df,
            model,
            sweep_settings,
            resolve_output_folder(spark, out_dir, "image_sweep"),
        )
        sweep.run()
        if conclude:
            sweep.conclude()
    return sweep.standings()
