import csv
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from evenkeel.plans import images, imports, matching
from evenkeel.sources.catalog import CASE_FIELDS, CONTROL_FIELDS
from evenkeel.sources.json_logs import ExperimentLogs
from evenkeel.sources.manifest_csv import NULL_VALUES
from tests.odd_study import make_edge_case_tables
from tests.support import assert_same_rows, encode_png, listing


@pytest.fixture(autouse=True)
def small_file_splits(configure):
    """Use small input splits so that test files are read by multiple tasks, as large files would be."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 20_000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )


def write_csv(path: Path, rows: list) -> str:
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(rows)
    return str(path)


def test_import_manifest_preserves_values_and_row_order(spark, tmp_path):
    # Generate synthetic fields from characters that commonly break CSV parsers.
    rng, tokens, input_rows = (
        Random(0),
        ['"', ",", " ", "\\", "#", "a", "é", "\t", "'", "NA"],
        [],
    )
    for i in range(2000):
        fields = {
            name: "".join(rng.choices(tokens, k=rng.randrange(5)))
            for name in CASE_FIELDS
        }
        input_rows.append(fields | {"empi_anon": i, "acc_anon": -i, "tissueden": 2})
    input_rows[0]["race"] = 'long "field" ' * 20_000
    path = write_csv(
        tmp_path / "cases.csv", [CASE_FIELDS, *(row.values() for row in input_rows)]
    )

    expected = [
        {"row_id": row_id}
        | {name: None if value in NULL_VALUES else value for name, value in row.items()}
        for row_id, row in enumerate(input_rows)
    ]
    assert_same_rows(
        imports.import_manifest(spark, str(tmp_path), path=path, table="case_manifest"),
        expected,
    )


def test_import_manifest_maps_columns_by_header(spark, tmp_path):
    header = [
        "",
        "Race",
        "ViewPosition",
        "note",
        "tissueden",
        "acc_anon",
        "empi_anon",
        "assigned_split",
    ]
    header += ["masked_png_paths", "masked_factors"]
    valid_row = [
        0,
        "A",
        "CC",
        "x",
        "2.0",
        1,
        1,
        "train",
        "/old/data/images/1.png",
        "[0.0]",
    ]
    path = write_csv(tmp_path / "cases.csv", [header, valid_row[:-1], valid_row])

    imported_df = imports.import_manifest(
        spark, str(tmp_path), path=path, table="case_manifest"
    )
    expected = listing(1, png_path=None, ethnicity=None)
    assert_same_rows(
        imported_df, [{name: expected[name] for name in ["row_id", *CASE_FIELDS]}]
    )
    (rejected,) = pq.read_table(tmp_path / "case_manifest_rejected.parquet").to_pylist()
    assert (rejected["line_no"], rejected["reason"]) == (2, "field_count")

    with pytest.raises(AnalysisException, match="already exists"):
        imports.import_manifest(spark, str(tmp_path), path=path, table="case_manifest")
    with pytest.raises(ValueError, match="lacks the columns include_in_tuning"):
        imports.import_manifest(
            spark, str(tmp_path), path=path, table="control_manifest"
        )


def test_extra_column_can_be_imported_and_used_for_matching(spark, tmp_path):
    for table, age_bands in (
        ("case_manifest", ["40s", "40s", "NA"]),
        ("control_manifest", ["40s", "50s", "", ""]),
    ):
        rows = [
            [*(listing(0)[name] for name in CONTROL_FIELDS), band] for band in age_bands
        ]
        path = write_csv(
            tmp_path / f"{table}.csv", [[*CONTROL_FIELDS, "Age band"], *rows]
        )
        imports.import_manifest(
            spark, str(tmp_path), path=path, table=table, extra=["age_band"]
        )
    sampled = matching.balance_controls(
        spark, str(tmp_path), features=["age_band"]
    ).collect()
    assert sorted(row.age_band for row in sampled) == ["40s", "nan"]


def test_import_log_keeps_all_lines_with_line_number_and_model_name(spark, tmp_path):
    log_lines = [row["line_text"] for row in make_edge_case_tables()["tuning_log"]]
    lines_by_model = {"first": log_lines, "b é+100%": log_lines[:3]}
    for name, lines in lines_by_model.items():
        (tmp_path / "logs" / name).mkdir(parents=True)
        (tmp_path / "logs" / name / "tuning.json").write_text(
            "".join(f"{line}\n" for line in lines)
        )
    expected = [
        {"model_name": name, "line_no": line_no, "line_text": text}
        for name, lines in lines_by_model.items()
        for line_no, text in enumerate(lines, 1)
    ]
    imported_df = imports.import_log(
        spark, str(tmp_path), path=f"{tmp_path}/logs/*/tuning.json", table="tuning_log"
    )
    assert_same_rows(imported_df, expected)


def test_import_log_preserves_experiment_log_append_order(spark, tmp_path):
    log = ExperimentLogs(spark, str(tmp_path / "logs"))
    model_name = "b/é: 50%+"
    for first_line_no in range(1, 24, 2):
        log.append_texts(model_name, [str(first_line_no), str(first_line_no + 1)])
    imported_df = imports.import_log(
        spark, str(tmp_path), path=f"{log.path}/*/*", table="tuning_log"
    )
    assert sorted(map(tuple, imported_df.collect())) == [
        (model_name, line_no, str(line_no)) for line_no in range(1, 25)
    ]


def test_imported_images_are_readable_by_image_jobs(spark, tmp_path):
    image_path = tmp_path / "store" / "0_0" / "train" / "é x" / "a b.png"
    image_path.parent.mkdir(parents=True)
    image_path.write_bytes(encode_png(np.full((2, 2, 1), 9), 0))
    imports.import_images(spark, str(tmp_path), path=str(tmp_path / "store"))
    (sample,) = images.class_folder_dataset(
        spark, str(tmp_path), base=str(tmp_path / "store")
    ).collect()
    assert (sample.file_path, sample.split_name, sample.class_name) == (
        str(image_path),
        "train",
        "é x",
    )
    assert images.image_decode_audit(spark, str(tmp_path)).first()[-3:] == (36, 36, 36)
