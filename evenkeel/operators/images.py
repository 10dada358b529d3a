"""Image operators. Decoded pixels stay within a task; only compressed files or their summaries are shuffled."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenkeel.functions.draws import uniform
from evenkeel.functions.scores import class_counts
from evenkeel.imaging import png, warps
from evenkeel.imaging.augmentation import AugmentationStep, apply_plan
from evenkeel.operators.joins import LookupTable
from evenkeel.session import as_arrow_schema, get_shuffle_partitions

# Tensors are stored as little-endian float32 bytes, which Parquet writes many times faster than arrays.
TENSOR_TYPE = "<f4"

LISTINGS_PER_ROW = 500
CROP_BOX = ("box_top", "box_left", "box_height", "box_width")

ImageBatchFn = Callable[[np.ndarray, pa.RecordBatch], Mapping[str, np.ndarray]]


def to_arrow(values: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
    """Convert ``values`` to an Arrow array along the first axis. List and binary types flatten the remaining axes.

    For integer types, NaN becomes null.
    """
    if pa.types.is_list(arrow_type):
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values[0].size
        return pa.ListArray.from_arrays(
            offsets, pa.array(values.ravel(), arrow_type.value_type), arrow_type
        )
    if pa.types.is_binary(arrow_type):
        return pa.array([value.tobytes() for value in values], arrow_type)
    return pa.array(values, arrow_type, from_pandas=pa.types.is_integer(arrow_type))


def map_images(files: DataFrame, batch_fn: ImageBatchFn, output_ddl: str) -> DataFrame:
    """Decode ``content`` and replace it with ``status``, ``height``, ``width``, ``colour`` and ``batch_fn``'s output.

    ``batch_fn`` takes the pixels of same-sized images, as in a ``png.ImageBatch``, and their rows' other columns, and
    returns the columns declared in ``output_ddl``. Undecodable files keep their row, with nulls and a status other than
    ``ok``. A file from ``join_listings`` is decoded once and yields one row per listing, with that listing's columns.
    """
    has_listings = "listings" in files.columns
    passthrough_schema = (
        files.schema["listings"].dataType.elementType
        if has_listings
        else files.drop("content").schema
    )
    added_schema = StructType.fromDDL(
        f"status string, height int, width int, colour string, {output_ddl}"
    )
    added_fields = as_arrow_schema(added_schema)

    def build_output(
        images: png.ImageBatch, rows: pa.RecordBatch, file_indices: np.ndarray | slice
    ) -> pa.RecordBatch:
        metadata, computed = {"status": images.status, "colour": images.colour}, {}
        if images.pixels is not None:
            metadata["height"], metadata["width"] = images.pixels.shape[2:]
            computed = batch_fn(images.pixels[file_indices], rows)
        arrays = [
            (
                to_arrow(computed[field.name], field.type)
                if field.name in computed
                else pa.repeat(
                    pa.scalar(metadata.get(field.name), field.type), len(rows)
                )
            )
            for field in added_fields
        ]
        return pa.record_batch(
            rows.columns + arrays, passthrough_schema.names + added_schema.names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for images in png.decode(batch["content"].to_pylist()):
                if not has_listings:
                    yield build_output(
                        images,
                        batch.select(passthrough_schema.names).take(images.positions),
                        slice(None),
                    )
                    continue
                listings = batch["listings"].take(images.positions)
                chunk_size = len(images.positions)
                rows = pa.RecordBatch.from_struct_array(listings.flatten())
                file_indices = pc.list_parent_indices(listings)
                for start in range(0, len(rows), chunk_size):
                    yield build_output(
                        images,
                        rows.slice(start, chunk_size),
                        file_indices.slice(start, chunk_size).to_numpy(),
                    )

    return files.mapInArrow(
        process_partition, StructType(passthrough_schema.fields + added_schema.fields)
    )


def join_listings(files: DataFrame, listings: DataFrame) -> DataFrame:
    """Join files to listings on ``target_path``, returning each matched file's ``content`` and a ``listings`` array.

    Small listing tables are broadcast to avoid shuffling file content. Otherwise a Bloom filter first prunes
    unreferenced files. Files with many listings are salted into several rows to spread the work across tasks.
    """
    join_keys = ["file_path"]
    keyed_listings = listings.where("target_path IS NOT NULL").selectExpr(
        "target_path AS file_path", "struct(*) AS listing"
    )
    n_parts = F.ceil(F.count("*") / LISTINGS_PER_ROW).alias("n_parts")
    hot_paths = LookupTable(
        keyed_listings.groupBy(join_keys).agg(n_parts).where("n_parts > 1"), join_keys
    )
    salted_listings = hot_paths.attach(keyed_listings, "left").withColumn(
        "part", F.zeroifnull(F.pmod(F.xxhash64("listing"), "n_parts"))
    )
    lookup = LookupTable(
        salted_listings.groupBy(*join_keys, "part").agg(
            F.collect_list("listing").alias("listings")
        ),
        join_keys,
    )
    if lookup.is_small and not hot_paths.n_rows:
        return lookup.attach(files).select("content", "listings")
    parts = F.expr("explode(sequence(0, coalesce(n_parts, 1) - 1)) AS part")
    salted_files = hot_paths.attach(lookup.prune(files), "left").select(
        *join_keys, "content", parts
    )
    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    salted_files = salted_files.repartition(
        get_shuffle_partitions(files.sparkSession), *join_keys, "part"
    )
    return salted_files.join(
        lookup.table.hint("shuffle_hash"), [*join_keys, "part"]
    ).select("content", "listings")


def find_unmatched_listings(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Find listings with no file, setting ``reason`` to ``no_target`` or ``no_file``. Does not read file content."""
    missing_paths = listings.select("target_path").subtract(
        files.selectExpr("file_path AS target_path")
    )
    unmatched = LookupTable(missing_paths, ["target_path"]).attach(listings, "semi")
    return unmatched.withColumn(
        "reason", F.expr("IF(target_path IS NULL, 'no_target', 'no_file')")
    )


def summarise_decoding(files: DataFrame) -> DataFrame:
    """Return each file's decode status, dimensions and mean normalised pixel value, ``plain_mean``."""

    def compute_mean(
        pixels: np.ndarray, _rows: pa.RecordBatch
    ) -> dict[str, np.ndarray]:
        return {
            "plain_mean": warps.normalise(
                pixels.mean(axis=(2, 3), keepdims=True) / 255
            ).mean(axis=(1, 2, 3))
        }

    return map_images(files, compute_mean, "plain_mean double")


def summarise_pixels(files: DataFrame) -> DataFrame:
    """Compute each file's ``min_value``, ``max_value``, and per-channel ``sums`` and sums of ``squares``."""

    def summarise(pixels: np.ndarray, _rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        values = pixels.reshape(*pixels.shape[:2], -1)
        stats_shape = (len(values), len(warps.CHANNELS))
        return {
            "min_value": values.min(axis=(1, 2)),
            "max_value": values.max(axis=(1, 2)),
            "sums": np.broadcast_to(values.sum(axis=2, dtype=np.int64), stats_shape),
            "squares": np.broadcast_to(
                np.square(values, dtype=np.uint16).sum(axis=2, dtype=np.int64),
                stats_shape,
            ),
        }

    return map_images(
        files,
        summarise,
        "min_value int, max_value int, sums array<bigint>, squares array<bigint>",
    )


def normalised_tensors(files: DataFrame) -> DataFrame:
    """Convert each image to a normalised ``tensor`` in CHW order, with its channel means and centre red value."""

    def to_tensors(pixels: np.ndarray, _rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        height, width = pixels.shape[2:]
        means = warps.normalise(pixels.mean(axis=(2, 3), keepdims=True) / 255)
        centres = warps.normalise(
            pixels[:, :, height // 2, width // 2, None, None] / 255
        )
        return {
            **{
                f"mean_{channel}": means[:, index, 0, 0]
                for index, channel in enumerate(warps.CHANNELS)
            },
            "centre_red": centres[:, 0, 0, 0],
            "tensor": warps.normalise(warps.scale_pixels(pixels)).astype(
                TENSOR_TYPE, copy=False
            ),
        }

    output_ddl = "mean_red double, mean_green double, mean_blue double, centre_red double, tensor binary"
    return map_images(files, to_tensors, output_ddl)


def resize_images(files: DataFrame, size: tuple[int, int]) -> DataFrame:
    """Resize images to ``size`` and return their RGB bytes as ``features``, dropping undecodable files."""

    def resize(pixels: np.ndarray, _rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        resized = np.rint(warps.resize(pixels.astype(np.float32), size)).astype(
            np.uint8
        )
        return {
            "features": np.broadcast_to(
                resized, (len(pixels), len(warps.CHANNELS), *size)
            )
        }

    valid_images = map_images(files, resize, "features binary").where("status = 'ok'")
    return valid_images.drop("status", "height", "width", "colour")


def with_augmentation_plan(
    df: DataFrame, steps: Sequence[AugmentationStep], seed: int, *key_cols: str | Column
) -> DataFrame:
    """Add one column per parameter of ``steps``, sampled per key. Values are null where the step is skipped."""
    plan = {}
    for step in steps:
        is_applied = uniform(seed, *key_cols, F.lit(step.name)) < step.chance
        for parameter in step.parameters:
            value = parameter.scale(
                uniform(seed, *key_cols, F.lit(f"{step.name}.{parameter.name}"))
            )
            plan[parameter.name] = F.when(
                is_applied, F.floor(value).cast("int") if parameter.is_whole else value
            )
    return df.withColumns(plan)


def augmented_tensors(
    planned_files: DataFrame,
    steps: Sequence[AugmentationStep],
    size: tuple[int, int] | None,
) -> DataFrame:
    """Apply each row's augmentation plan and return the normalised ``tensor``, its size, mean and standard deviation.

    If ``steps`` includes the built-in crop, the ``CROP_BOX`` columns hold its bounding box in pixels.
    """
    param_names = [parameter.name for step in steps for parameter in step.parameters]
    crop_params = [
        parameter.name
        for step in steps
        if step.warp is warps.crop
        for parameter in step.parameters
    ]

    def augment(pixels: np.ndarray, rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        plan = {
            name: rows[name].cast(pa.float64()).to_numpy(zero_copy_only=False)
            for name in param_names
        }
        images = warps.resize(
            apply_plan(warps.scale_pixels(pixels), steps, plan),
            size or pixels.shape[2:],
        )
        tensors = warps.normalise(images).reshape(len(images), -1)
        box = (
            warps.crop_box(
                pixels.shape[2:], **{name: plan[name] for name in crop_params}
            )
            if crop_params
            else ()
        )
        return {
            **dict(zip(CROP_BOX, box)),
            "tensor_height": np.full(len(images), images.shape[2]),
            "tensor_width": np.full(len(images), images.shape[3]),
            "mean_value": tensors.mean(axis=1, dtype=np.float64),
            "std_value": tensors.std(axis=1, dtype=np.float64),
            "tensor": tensors.astype(TENSOR_TYPE, copy=False),
        }

    tensor_ddl = "tensor_height int, tensor_width int, mean_value double, std_value double, tensor binary"
    return map_images(
        planned_files,
        augment,
        ", ".join([*(f"{name} int" for name in CROP_BOX), tensor_ddl]),
    )


def channel_moments(
    files_with_listings: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the mean and population standard deviation of normalised pixel values per group and ``channel``.

    Each file has one listing per group, weighted by ``n_uses``. Sums use exact integer arithmetic, and since
    normalisation is linear, it is applied after aggregation.
    """
    channel_structs = ", ".join(
        f"struct('{name}', {mean}D, {std}D, sums[{index}], squares[{index}])"
        for index, (name, mean, std) in enumerate(
            zip(warps.CHANNELS, warps.CHANNEL_MEANS, warps.CHANNEL_STDS)
        )
    )
    # Centre on the rounded mean before casting to double to avoid catastrophic cancellation in the variance.
    variance = "double(squares - level * (2 * total - level * n_pixels)) / n_pixels - pow(raw_mean - level, 2)"
    return (
        summarise_pixels(files_with_listings)
        .where("status = 'ok'")
        .selectExpr(
            "* EXCEPT (squares)",
            f"inline(array({channel_structs})) AS (channel, mean, std, total, squares)",
        )
        .groupBy(*group_cols, "channel", "mean", "std")
        .agg(
            F.expr("sum(n_uses) AS n_images"),
            F.expr("sum(n_uses * height * width) AS n_pixels"),
            *(
                F.expr(f"sum(n_uses * CAST({name} AS decimal(18))) AS {name}")
                for name in ("total", "squares")
            ),
        )
        .selectExpr(
            "*", "double(total) / n_pixels AS raw_mean", "int(round(raw_mean)) AS level"
        )
        .selectExpr(
            *group_cols,
            "channel",
            "n_images",
            "n_pixels",
            "(raw_mean / 255 - mean) / std AS mean_value",
            f"sqrt(greatest({variance}, 0D)) / 255 / std AS std_value",
        )
    )


def find_broken_links(listings: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Find target paths ``missing`` from storage and ``unused`` files in ``folder``. Does not read file content."""
    references = listings.selectExpr("target_path AS file_path", "label").where(
        "file_path IS NOT NULL"
    )
    is_unused = F.expr("n_cases + n_controls = 0") & F.col("file_path").startswith(
        f"{folder.rstrip('/')}/"
    )
    problem = F.when(~F.col("is_stored"), "missing").when(is_unused, "unused")
    return (
        references.unionByName(files.select("file_path"), allowMissingColumns=True)
        .groupBy("file_path")
        .agg(*class_counts(), F.expr("any(label IS NULL) AS is_stored"))
        .select("file_path", problem.alias("problem"), "n_cases", "n_controls")
        .where("problem IS NOT NULL")
    )
