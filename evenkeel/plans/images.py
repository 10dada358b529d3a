"""Image store jobs. Each pool row resolves to its image path for ``mask_key``, rebased onto ``root``."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.functions.masks import target_path
from evenkeel.imaging.augmentation import (
    AUGMENTATION,
    get_enabled_steps,
    get_output_size,
)
from evenkeel.imaging.warps import CHANNELS
from evenkeel.operators import images
from evenkeel.operators.joins import LookupTable
from evenkeel.operators.pools import build_tuning_pool
from evenkeel.operators.sampling import shuffle_into_batches
from evenkeel.session import cached, checkpoint_with_aggregates, run_concurrently
from evenkeel.sources.catalog import (
    read_manifests,
    read_repartitioned,
    read_table,
    repartition_if_needed,
    table_path,
)
from evenkeel.sources.folders import resolve_output_folder
from evenkeel.sources.image_folders import find_class_folder_samples
from evenkeel.sources.stored import StoredTable
from evenkeel.study import (
    BATCH_SIZE,
    IMAGE_BASE,
    MANIFEST_ROW_KEY,
    MASK_KEY,
    MATCHING_SEED,
    SPLIT_COLUMN,
    SPLITS,
    STORE_ROOT,
)

__all__ = [
    "load_image_dataset",
    "class_folder_dataset",
    "load_class_folder_batches",
    "image_decode_audit",
    "image_link_audit",
    "channel_statistics",
    "augment_plan",
    "augment_images",
]


def _read_pool_targets(
    spark: SparkSession, data_dir: str, mask_key: str, root: str
) -> DataFrame:
    pool_df = build_tuning_pool(*read_manifests(spark, data_dir))
    return pool_df.select(
        *MANIFEST_ROW_KEY,
        SPLIT_COLUMN,
        target_path(mask_key, root).alias("target_path"),
    )


def read_listed_files(listings_df: DataFrame, data_dir: str) -> DataFrame:
    """Read the image files referenced by ``listings_df``, joined using ``operators.images.join_listings``."""
    joined_df = images.join_listings(
        read_table(listings_df.sparkSession, data_dir, "image_files"), listings_df
    )
    return repartition_if_needed(joined_df, table_path(data_dir, "image_files"))


def _write_tensors(
    targets_df: DataFrame,
    data_dir: str,
    to_tensors: Callable[[DataFrame], DataFrame],
    output_path: str,
) -> DataFrame:
    """Write tensors for ``targets_df``, quarantine failed rows, and return the successful rows without pixel data.

    Unreadable files are also written, to their own ``status`` partition, so that each image is decoded only once.
    """
    spark = targets_df.sparkSession
    tensors_table = StoredTable(
        spark, f"{output_path}/tensors", partition_by=["status", SPLIT_COLUMN]
    )
    with cached(targets_df):
        tensors_df, missing_df = run_concurrently(
            spark,
            lambda: tensors_table.replace(
                to_tensors(read_listed_files(targets_df, data_dir)).drop("colour")
            ).read(),
            lambda: images.find_unmatched_listings(
                targets_df, read_table(spark, data_dir, "image_files")
            ),
        )
        unreadable_df = tensors_df.filter("status != 'ok'").selectExpr(
            *targets_df.columns, "status AS reason"
        )
        StoredTable(spark, f"{output_path}/quarantine").replace(
            unreadable_df.unionByName(missing_df)
        )
    return tensors_df.filter("status = 'ok'").drop("status", "target_path", "tensor")


def load_image_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    mask_key: str = MASK_KEY,
    root: str = STORE_ROOT,
    out_dir: str | None = None,
) -> DataFrame:
    """Load each pool row's image as a normalised RGB tensor in channel, height, width (CHW) order.

    Writes labelled ``tensors``, partitioned by split under ``status=ok``; read one with ``np.frombuffer(tensor, "<f4")``.
    Rows with no target path, or with a missing or unreadable file, are written to ``quarantine`` with the reason.
    Returns each tensor's size and channel means.
    """
    output_path = resolve_output_folder(spark, out_dir, "load_image_dataset")
    return _write_tensors(
        _read_pool_targets(spark, data_dir, mask_key, root),
        data_dir,
        images.normalised_tensors,
        output_path,
    )


def class_folder_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    base: str = IMAGE_BASE,
    mask_key: str = MASK_KEY,
    split_folders: Mapping[str, str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """List the files under ``base/mask_key/<split>/<class>/`` as labelled samples.

    ``split_folders`` maps split names to their folders. Class folders are indexed from 0 in name order within each split.
    Writes ``samples``, partitioned by split, and the class-to-label mapping as ``classes``.
    """
    samples_df, class_lookup = _read_labelled_samples(
        spark, data_dir, f"{base.rstrip('/')}/{mask_key}", split_folders
    )
    labelled_df = samples_df.selectExpr(
        "file_path", *class_lookup.on, "label", "bigint(length(content)) AS n_bytes"
    )
    output_path = resolve_output_folder(spark, out_dir, "class_folder_dataset")
    samples_table, _ = run_concurrently(
        spark,
        lambda: StoredTable(
            spark, f"{output_path}/samples", partition_by=["split_name"]
        ).replace(labelled_df),
        lambda: StoredTable(spark, f"{output_path}/classes").replace(
            class_lookup.table
        ),
    )
    return samples_table.read()


def _read_labelled_samples(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    split_folders: Mapping[str, str] | None,
) -> tuple[DataFrame, LookupTable]:
    """Return the labelled files in the class folders under ``folder``, and the class-to-label lookup table."""
    files_df = read_table(spark, data_dir, "image_files")
    join_keys = ["split_name", "class_name"]
    samples_df = find_class_folder_samples(
        files_df, folder, split_folders or {split: split for split in SPLITS}
    )
    class_index = (
        F.row_number().over(Window.partitionBy("split_name").orderBy("class_name")) - 1
    )
    class_lookup = LookupTable(
        samples_df.groupBy(join_keys)
        .agg(F.count("*").alias("n_samples"))
        .withColumn("label", class_index),
        join_keys,
    )
    return class_lookup.attach(samples_df), class_lookup


def load_class_folder_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    base: str = IMAGE_BASE,
    mask_key: str = MASK_KEY,
    split_folders: Mapping[str, str] | None = None,
    configuration: Mapping[str, Mapping] = AUGMENTATION,
    batch_size: int = BATCH_SIZE,
    seed: int = MATCHING_SEED,
    epoch: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Load class folders as one epoch of shuffled batches of augmented, normalised tensors with labels.

    Samples and labels match ``class_folder_dataset``; no manifest is needed. The first pass writes unreadable samples
    to ``quarantine`` with the reason, so that only a split's last batch can be partial. The second writes ``tensors``,
    partitioned by split, with ``label``, ``batch_num`` and ``item_num``. Tensors never go through a Spark shuffle.

    Returns each image's original size and mean, crop box in pixels, applied-step flags, tensor mean and batch number.
    """
    output_path = resolve_output_folder(spark, out_dir, "load_class_folder_batches")
    steps = get_enabled_steps(configuration)
    samples_df, _ = _read_labelled_samples(
        spark, data_dir, f"{base.rstrip('/')}/{mask_key}", split_folders
    )
    samples_df = repartition_if_needed(
        samples_df.select("file_path", "split_name", "label", "content"),
        table_path(data_dir, "image_files"),
    )
    decode_results_df, totals = checkpoint_with_aggregates(
        images.summarise_decoding(samples_df), n_samples=F.count("*")
    )
    unreadable_df = decode_results_df.filter("status != 'ok'").selectExpr(
        "file_path", "split_name", "label", "status AS reason"
    )
    StoredTable(spark, f"{output_path}/quarantine").replace(unreadable_df)

    readable_df = decode_results_df.filter("status = 'ok'").selectExpr(
        "file_path AS target_path",
        "split_name",
        "label",
        "plain_mean",
        f"{int(epoch)}L AS epoch",
    )
    row_key = ["target_path"]
    batched_df = shuffle_into_batches(
        readable_df,
        ["epoch", "split_name"],
        row_key,
        batch_size,
        seed,
        totals["n_samples"],
    )
    plan_df = images.with_augmentation_plan(batched_df, steps, seed, "epoch", *row_key)
    with cached(plan_df):
        augmented_df = images.augmented_tensors(
            read_listed_files(plan_df, data_dir), steps, get_output_size(configuration)
        )
    tensors_table = StoredTable(
        spark, f"{output_path}/tensors", partition_by=["split_name"]
    )
    tensors_table.replace(
        augmented_df.withColumnRenamed("target_path", "file_path").drop(
            "status", "colour"
        )
    )

    applied_by_step = {
        step.name: F.isnotnull(step.parameters[0].name) for step in steps
    }
    flag_to_step = {
        "rotated": "rotation",
        "jittered": "colour_jitter",
        "blurred": "blur",
    }
    return tensors_table.read().select(
        *("file_path", "split_name", "label", "height", "width", "plain_mean"),
        *(F.col(name).alias(name.replace("box", "crop")) for name in images.CROP_BOX),
        *(
            applied_by_step.get(step, F.lit(False)).alias(flag)
            for flag, step in flag_to_step.items()
        ),
        F.col("mean_value").alias("augmented_mean"),
        "batch_num",
    )


def image_decode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every stored file to RGB and report its size, colour type and pixel range, or why it cannot be read."""
    pixel_stats_df = images.summarise_pixels(
        read_repartitioned(spark, data_dir, "image_files").select(
            "file_path", "content"
        )
    )
    channel_sum_exprs = (
        f"sums[{index}] AS sum_{channel}" for index, channel in enumerate(CHANNELS)
    )
    return pixel_stats_df.selectExpr("* EXCEPT (sums, squares)", *channel_sum_exprs)


def image_link_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    base: str = IMAGE_BASE,
    mask_key: str = MASK_KEY,
    root: str = STORE_ROOT,
) -> DataFrame:
    """Check before training for pool paths missing from the store, and ``mask_key`` files that no pool references."""
    targets_df = _read_pool_targets(spark, data_dir, mask_key, root)
    files_df = read_table(spark, data_dir, "image_files")
    return images.find_broken_links(
        targets_df, files_df, f"{base.rstrip('/')}/{mask_key}"
    )


def channel_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    mask_key: str = MASK_KEY,
    root: str = STORE_ROOT,
) -> DataFrame:
    """Compute each pool's per-channel mean and standard deviation after the fixed normalisation (ideally 0 and 1)."""
    targets_df = _read_pool_targets(spark, data_dir, mask_key, root)
    with cached(
        targets_df.groupBy("label", SPLIT_COLUMN, "target_path").agg(
            F.count("*").alias("n_uses")
        )
    ) as path_counts_df:
        return images.channel_moments(
            read_listed_files(path_counts_df, data_dir), ["label", SPLIT_COLUMN]
        )


def augment_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    configuration: Mapping[str, Mapping] = AUGMENTATION,
    seed: int = MATCHING_SEED,
    epoch: int = 0,
) -> DataFrame:
    """Generate one epoch's augmentation plan: the steps to apply to each pool row and their random parameters.

    See ``imaging.augmentation`` for the ``configuration`` format. ``augment_images`` applies the same plan.
    """
    pool_df = build_tuning_pool(*read_manifests(spark, data_dir)).select(
        *MANIFEST_ROW_KEY, SPLIT_COLUMN
    )
    steps = get_enabled_steps(configuration, detailed=False)
    return images.with_augmentation_plan(
        pool_df, steps, seed, F.lit(epoch), *MANIFEST_ROW_KEY
    )


def augment_images(
    spark: SparkSession,
    data_dir: str,
    *,
    configuration: Mapping[str, Mapping] = AUGMENTATION,
    seed: int = MATCHING_SEED,
    epoch: int = 0,
    size: tuple[int, int] | None = None,
    mask_key: str = MASK_KEY,
    root: str = STORE_ROOT,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply one epoch's random crop and resize, rotation, colour jitter and blur to every pool image.

    Output height and width come from ``size``, falling back to the configuration and then the original image size.
    Tensors are normalised and written as in ``load_image_dataset``. Returns the parameters used for each image, and its
    tensor's size, mean and standard deviation.
    """
    steps = get_enabled_steps(configuration)
    targets_df = _read_pool_targets(spark, data_dir, mask_key, root)
    plan_df = images.with_augmentation_plan(
        targets_df, steps, seed, F.lit(epoch), *MANIFEST_ROW_KEY
    )
    augment = partial(
        images.augmented_tensors,
        steps=steps,
        size=size or get_output_size(configuration),
    )
    return _write_tensors(
        plan_df,
        data_dir,
        augment,
        resolve_output_folder(spark, out_dir, "augment_images"),
    )
