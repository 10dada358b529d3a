"""Jobs that ingest manifests and build pools from them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenkeel.functions.masks import UNRESOLVED_PATH, target_path
from evenkeel.operators import pools
from evenkeel.session import cached, run_concurrently
from evenkeel.sources.catalog import (
    CASE_FIELDS,
    CONTROL_FIELDS,
    read_with_inferred_schema,
    read_manifests,
    read_repartitioned,
    read_table,
)
from evenkeel.sources.folders import resolve_output_folder
from evenkeel.sources.manifest_csv import parse_deliveries
from evenkeel.sources.stored import StoredTable
from evenkeel.study import MANIFEST_ROW_KEY, MASK_KEY, SPLIT_COLUMN, STORE_ROOT

__all__ = [
    "ingest_manifest_csv",
    "merge_manifest_deliveries",
    "prepare_manifest",
    "manifest_attrition",
    "mask_variant_paths",
    "mask_coverage",
]

IMAGE_KEY = ["png_path", "label"]
VERSION_TYPE = "struct<received_at timestamp, source_file string, position bigint>"
REJECTED_LINE_COLUMNS = ["file_name", "line_no", "reason", "line_text"]


def ingest_manifest_csv(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the delivered case and control CSV lines into one typed table.

    Writes valid rows to ``manifest`` and rejected lines, with a reason, to ``quarantine``. A rerun overwrites both.
    """
    out_path = resolve_output_folder(spark, out_dir, "ingest_manifest_csv")
    manifest = StoredTable(spark, f"{out_path}/manifest")
    quarantine = StoredTable(spark, f"{out_path}/quarantine")
    with cached(
        parse_deliveries(read_repartitioned(spark, data_dir, "manifest_lines"))
    ) as lines:
        accepted = lines.filter("reason IS NULL").select(
            "file_name", "line_no", "label", *CONTROL_FIELDS
        )
        rejected = lines.filter("reason IS NOT NULL").select(REJECTED_LINE_COLUMNS)
        run_concurrently(
            spark,
            lambda: manifest.replace(accepted),
            lambda: quarantine.replace(rejected),
        )
    return manifest.read()


def merge_manifest_deliveries(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert CSV deliveries of new and corrected images into a single current manifest.

    The ``manifest`` table is initialized from the case and control manifests and holds each image's latest row in full.
    Only incoming rows newer than the stored ones are written, so the merge is idempotent and independent of delivery
    order. Rejected lines and rows without a ``png_path`` go to ``quarantine``.
    """
    out_path = resolve_output_folder(spark, out_dir, "merge_manifest_deliveries")
    manifest = StoredTable(spark, f"{out_path}/manifest", key=IMAGE_KEY)
    quarantine = StoredTable(
        spark, f"{out_path}/quarantine", key=["file_name", "line_no", *MANIFEST_ROW_KEY]
    )
    base_rows = pools.union_manifests(*read_manifests(spark, data_dir))
    lines = parse_deliveries(read_repartitioned(spark, data_dir, "manifest_lines"))
    lines = lines.withColumn(
        "reason", F.expr("coalesce(reason, IF(png_path IS NULL, 'no_png_path', NULL))")
    )

    def upsert_manifest() -> None:
        if not manifest.exists():
            manifest.replace(
                _get_latest_records(
                    base_rows.filter("png_path IS NOT NULL"), "NULL", "NULL", "row_id"
                )
            )
        updates = _get_latest_records(
            lines.filter("reason IS NULL"), "received_at", "file_name", "line_no"
        ).alias("new")
        is_stale = F.expr(
            "new.label = old.label AND new.png_path = old.png_path AND new.version <= old.version"
        )
        manifest.append(updates.join(manifest.read().alias("old"), is_stale, "anti"))

    def quarantine_invalid_rows() -> None:
        rejected = lines.filter("reason IS NOT NULL").select(
            "label", *REJECTED_LINE_COLUMNS
        )
        missing_path_rows = base_rows.filter("png_path IS NULL").selectExpr(
            *MANIFEST_ROW_KEY, "'no_png_path' AS reason"
        )
        quarantine.append(
            rejected.unionByName(missing_path_rows, allowMissingColumns=True)
        )

    with cached(lines):
        run_concurrently(spark, upsert_manifest, quarantine_invalid_rows)
    return manifest.read().select("label", *CONTROL_FIELDS, "version.source_file")


def _get_latest_records(
    df: DataFrame, received_at: str, source_file: str, position: str
) -> DataFrame:
    """Return the latest row per image by ``version``, a struct of the three SQL expressions. Nulls sort lowest.

    Spark also applies the window group limit before the shuffle, so heavily duplicated images do not cause skew.
    """
    version = F.expr(f"struct({received_at}, {source_file}, {position})").cast(
        VERSION_TYPE
    )
    return (
        df.select("label", *CONTROL_FIELDS, version.alias("version"))
        .withColumn(
            "age",
            F.row_number().over(
                Window.partitionBy(IMAGE_KEY).orderBy(F.desc("version"))
            ),
        )
        .filter("age = 1")
        .drop("age")
    )


def prepare_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    mask_key: str = MASK_KEY,
    root: str = STORE_ROOT,
    out_dir: str | None = None,
) -> DataFrame:
    """Build labelled train, val and test pools from the raw manifests, with one image path under ``root`` per row.

    Writes ``pools`` partitioned by split and class, ``pool_sizes``, and ``unresolved``: the rows without a path for
    ``mask_key``, whose ``target_path`` is ``CAUGHT_ERROR``. A rerun overwrites all three.
    """
    passthrough_cols = [
        "empi_anon",
        "acc_anon",
        "tissueden",
        "view_position",
        "race",
        "ethnicity",
        SPLIT_COLUMN,
    ]
    required_cols = ["row_id", *(field for field in CASE_FIELDS if field != "png_path")]
    cases = read_with_inferred_schema(spark, data_dir, "case_manifest", required_cols)
    controls = read_with_inferred_schema(
        spark, data_dir, "control_manifest", [*required_cols, "include_in_tuning"]
    )
    path = F.coalesce(target_path(mask_key, root), F.lit(UNRESOLVED_PATH))
    pool = pools.build_tuning_pool(cases, controls).select(
        *MANIFEST_ROW_KEY, *passthrough_cols, path.alias("target_path")
    )

    out_path = resolve_output_folder(spark, out_dir, "prepare_manifest")
    pool = (
        StoredTable(spark, f"{out_path}/pools", partition_by=[SPLIT_COLUMN, "label"])
        .replace(pool)
        .read()
    )
    sizes = pool.groupBy("label", SPLIT_COLUMN).agg(F.count("*").alias("n_images"))
    unresolved = pool.filter(F.col("target_path") == UNRESOLVED_PATH)
    run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{out_path}/pool_sizes").replace(sizes),
        lambda: StoredTable(spark, f"{out_path}/unresolved").replace(unresolved),
    )
    return pool


def manifest_attrition(
    spark: SparkSession, data_dir: str, *, mask_key: str = MASK_KEY
) -> DataFrame:
    """Count the manifest rows removed by each preparation rule and the usable rows that remain."""
    return pools.compute_attrition(
        pools.union_manifests(*read_manifests(spark, data_dir)), mask_key
    )


def mask_variant_paths(
    spark: SparkSession, data_dir: str, *, root: str = STORE_ROOT
) -> DataFrame:
    """Explode the parallel factor and path lists to one row per manifest row and mask factor, rebased on ``root``."""
    return pools.explode_mask_variants(
        pools.union_manifests(*read_manifests(spark, data_dir)), root
    )


def mask_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each mask used by an experiment, count the pool rows with and without a resolvable image path."""
    pool = pools.build_tuning_pool(*read_manifests(spark, data_dir))
    return pools.compute_mask_coverage(pool, read_table(spark, data_dir, "experiments"))
