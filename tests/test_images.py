import colorsys
import math
import struct
import zlib
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.imaging import png, warps
from evenkeel.imaging.augmentation import (
    AUGMENTATION,
    apply_plan,
    sample_plan,
    get_enabled_steps,
)
from evenkeel.plans import images, images_sql
from evenkeel.plans.shared_sql import POOL_TARGETS
from tests.odd_study import START_TIME
from tests.support import (
    query_duckdb,
    assert_same_rows,
    encode_png,
    group_rows_by,
    png_chunk,
    collect_rows,
    read_stored_rows,
    write_tables,
)

MEANS = np.array([0.485, 0.456, 0.406])
STDS = np.array([0.229, 0.224, 0.225])


def decode_bytewise(content: bytes | None) -> tuple[str, str | None, np.ndarray | None]:
    """Decode a PNG byte by byte and return its status, colour type and RGB pixels."""
    if not content or content[:8] != png.SIGNATURE:
        return "not_png" if content else "empty", None, None
    try:
        chunks, remaining = {}, content[8:]
        while b"IEND" not in chunks:
            length, chunk_type = struct.unpack_from(">I4s", remaining)
            assert remaining.startswith(
                png_chunk(chunk_type, remaining[8 : 8 + length])
            )
            chunks[chunk_type], remaining = (
                chunks.get(chunk_type, b"") + remaining[8 : 8 + length],
                remaining[12 + length :],
            )
        width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
        colour, n_channels = png.COLOUR_TYPES[colour_type]
        data = iter(zlib.decompress(chunks[b"IDAT"]))
        decoded = np.zeros((height + 1, width + 1, n_channels), int).tolist()
        for row in range(height):
            chunk_type = next(data)  # Reused here for the scanline's filter type.
            for column, channel in np.ndindex(width, n_channels):
                neighbours = (
                    decoded[row + 1][column][channel],
                    decoded[row][column + 1][channel],
                    decoded[row][column][channel],
                )
                distances = [
                    abs(neighbours[0] + neighbours[1] - neighbours[2] - value)
                    for value in neighbours
                ]
                predictor = (
                    0,
                    neighbours[0],
                    neighbours[1],
                    (neighbours[0] + neighbours[1]) // 2,
                    neighbours[distances.index(min(distances))],
                )[chunk_type]
                decoded[row + 1][column + 1][channel] = (next(data) + predictor) % 256
    except (AssertionError, struct.error, zlib.error, LookupError, StopIteration):
        return "damaged", None, None
    samples = np.array(decoded)[1:, 1:]
    if colour == "palette":
        return (
            "ok",
            colour,
            np.array(list(chunks[b"PLTE"])).reshape(-1, 3)[samples[..., 0]],
        )
    return (
        "ok",
        colour,
        samples[..., :3] if n_channels > 2 else samples[..., :1].repeat(3, axis=2),
    )


def load_pool_images(data_dir: str) -> list[dict]:
    rows = query_duckdb(
        data_dir,
        f"FROM {POOL_TARGETS} LEFT JOIN image_files ON target_path = file_path",
    )
    for row in rows:
        row["status"], _, pixels = decode_bytewise(row["content"])
        row["tensor"] = (
            None
            if pixels is None
            else ((pixels / 255 - MEANS) / STDS).transpose(2, 0, 1)
        )
    return rows


def read_stored_tensors(spark, out_dir: Path) -> list[dict]:
    valid_rows = group_rows_by(read_stored_rows(spark, out_dir / "tensors"), "status")[
        "ok",
    ]
    return [row | {"tensor": np.frombuffer(row["tensor"], "<f4")} for row in valid_rows]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(1, 9),
    st.integers(1, 9),
    st.sampled_from([0, 2, 4, 6]),
    st.integers(0, 10**6),
)
def test_png_round_trips_across_sizes_colour_types_and_filters(
    height, width, colour_type, seed
):
    rng = np.random.default_rng(seed)
    n_channels = png.COLOUR_TYPES[colour_type][1]
    samples = rng.integers(0, 256, (3, height, width, n_channels))
    (stack,) = png.decode(
        encode_png(image, colour_type, rng.integers(0, 5, height)) for image in samples
    )
    assert (
        stack.pixels.transpose(0, 2, 3, 1)
        == (samples[..., :3] if n_channels > 2 else samples[..., :1])
    ).all()


def test_decode_flags_invalid_files_without_affecting_valid_files(monkeypatch):
    # Synthetic files, deliberately corrupted.
    monkeypatch.setattr(png, "BYTES_AT_ONCE", 17)
    monkeypatch.setattr(png, "STACK_PIXELS", 1)
    samples = np.arange(6).reshape(2, 3, 1)
    valid_png = encode_png(samples, 0)

    def replace_header(*fields: int) -> bytes:
        return (
            valid_png[:8]
            + png_chunk(b"IHDR", struct.pack(">IIBBBBB", *fields))
            + valid_png[33:]
        )

    truncated = [valid_png[:end] for end in range(8, len(valid_png))]
    bit_flipped = [
        valid_png[:offset] + bytes([valid_png[offset] ^ 1]) + valid_png[offset + 1 :]
        for offset in range(8, len(valid_png))
    ]
    wrong_sizes = [(3, 1), (3, 3), (0, 2), (2**31, 2**31)]
    size_mismatches = [
        replace_header(width, height, 8, 0, 0, 0, 0) for width, height in wrong_sizes
    ]
    invalid = [
        encode_png(samples, 0, [5]),
        encode_png(samples, 3),
        encode_png(samples, 3, palette=bytes(15)),
    ]
    files_by_status = {
        "ok": [
            valid_png,
            encode_png(samples, 3, palette=bytes(18)),
            valid_png[:33] + png_chunk(b"gAMA", bytes(4)) + valid_png[33:],
        ],
        "empty": [None, b""],
        "not_png": [b"text", valid_png[:7]],
        "damaged": [
            *truncated,
            *bit_flipped,
            *size_mismatches,
            *invalid,
            valid_png[:33] + valid_png[-12:],
        ],
        "unsupported": [replace_header(3, 2, 8, 0, 0, 0, 1)],
    }
    expected = [
        status for status, contents in files_by_status.items() for _ in contents
    ]
    stacks = png.decode(
        content for contents in files_by_status.values() for content in contents
    )
    statuses = sorted(
        (position, stack.status) for stack in stacks for position in stack.positions
    )
    assert statuses == list(enumerate(expected))


def test_decode_audit_matches_reference_decoder(spark, data_dir):
    audit_df = images.image_decode_audit(spark, data_dir)
    expected = []
    for file in query_duckdb(data_dir, "FROM image_files"):
        status, colour, pixels = decode_bytewise(file["content"])
        stats = [None] * 8
        if status == "ok":
            stats = [
                *pixels.shape[:2],
                colour,
                int(pixels.min()),
                int(pixels.max()),
                *pixels.sum(axis=(0, 1)).tolist(),
            ]
        expected.append(
            dict(zip(audit_df.columns, [file["file_path"], status, *stats]))
        )
    assert_same_rows(audit_df, expected)


def test_pool_images_are_loaded_or_quarantined(spark, data_dir, tmp_path):
    loaded_df = images.load_image_dataset(spark, data_dir, out_dir=str(tmp_path))
    tensors = {
        (row["label"], row["row_id"]): row["tensor"]
        for row in read_stored_tensors(spark, tmp_path)
    }
    expected, expected_reasons = [], {}
    for row in load_pool_images(data_dir):
        key = (row["label"], row["row_id"])
        tensor = row["tensor"]
        if tensor is None:
            reason = row["status"] if row["file_path"] else "no_file"
            expected_reasons[key] = (
                "no_target" if row["target_path"] is None else reason
            )
            continue
        _, height, width = tensor.shape
        stats = [
            height,
            width,
            *tensor.mean(axis=(1, 2)).tolist(),
            tensor[0, height // 2, width // 2].item(),
        ]
        expected.append(
            dict(zip(loaded_df.columns, [*key, row["assigned_split"], *stats]))
        )
        np.testing.assert_allclose(tensors[key], tensor.ravel(), atol=1e-6)
    assert_same_rows(loaded_df, expected)
    quarantined_rows = read_stored_rows(spark, tmp_path / "quarantine")
    assert {
        (row["label"], row["row_id"]): row["reason"] for row in quarantined_rows
    } == expected_reasons


def test_channel_statistics_weight_pixels_equally(spark, data_dir):
    stats_df = images.channel_statistics(spark, data_dir)
    expected = []
    valid_rows = group_rows_by(load_pool_images(data_dir), "status")["ok",]
    for key, rows in group_rows_by(valid_rows, "label", "assigned_split").items():
        for index, channel in enumerate(["red", "green", "blue"]):
            values = np.concatenate([row["tensor"][index].ravel() for row in rows])
            stats = [
                channel,
                len(rows),
                len(values),
                values.mean().item(),
                values.std().item(),
            ]
            expected.append(dict(zip(stats_df.columns, [*key, *stats])))
    assert_same_rows(stats_df, expected)


def test_class_folder_labels_are_indexed_per_split(spark, tmp_path):
    paths = [
        "/b/m/one/pos/1.png",
        "/b/m/one/neg/2.png",
        "/b/m/two/pos/3.png",
        "/b/m/train/pos/4.png",
    ]
    tables_dir = write_tables(
        tmp_path,
        image_files=[{"file_path": path, "modified_at": START_TIME} for path in paths],
    )
    split_folders = {"train": "one", "val": "two"}
    images.class_folder_dataset(
        spark,
        tables_dir,
        base="/b",
        mask_key="m",
        split_folders=split_folders,
        out_dir=tables_dir,
    )
    classes = read_stored_rows(spark, tmp_path / "classes")
    class_labels = {
        (row["split_name"], row["class_name"]): row["label"] for row in classes
    }
    assert class_labels == {("train", "neg"): 0, ("train", "pos"): 1, ("val", "pos"): 0}


def test_augmentation_plan_respects_probabilities_and_ranges(spark, study_dir):
    plan = collect_rows(images.augment_plan(spark, study_dir))
    for step in AUGMENTATION.values():
        probability = step.get("chance", 1)
        assert all(
            len({row[name] is None for name in step["ranges"]}) == 1 for row in plan
        )
        for name, (low, high) in step["ranges"].items():
            values = [row[name] for row in plan if row[name] is not None]
            assert abs(len(values) / len(plan) - probability) <= 5 * math.sqrt(
                probability * (1 - probability) / len(plan)
            )
            assert abs(fmean(values) - (low + high) / 2) <= 5 * (
                high - low
            ) / math.sqrt(12 * len(values))
            assert low <= min(values) and max(values) <= high
    joint_frequency = fmean(
        row["hue"] is not None and row["blur_kernel"] is not None for row in plan
    )
    assert joint_frequency == pytest.approx(0.2 * 0.2, abs=0.02)


def test_augmentation_plan_uses_configured_steps(spark, odd_dir):
    configuration = {
        "off": {"ranges": {"a": (0.0, 1.0)}},
        "always": {"enabled": True, "ranges": {"b": (-1, 1)}},
        "never": {"enabled": True, "chance": 0, "ranges": {"c": (0.0, 1.0)}},
    }
    plan_df = images.augment_plan(spark, odd_dir, configuration=configuration)
    assert {row[3:] for row in plan_df.collect()} == {(-1, None), (0, None), (1, None)}


def test_augmentation_applies_plan_to_every_valid_image(spark, odd_dir, tmp_path):
    plan_df = images.augment_plan(spark, odd_dir)
    augmented_df = images.augment_images(
        spark, odd_dir, size=(5, 4), out_dir=str(tmp_path)
    )
    valid_keys = {
        (row["label"], row["row_id"])
        for row in load_pool_images(odd_dir)
        if row["status"] == "ok"
    }
    expected = [
        row
        for row in collect_rows(plan_df)
        if (row["label"], row["row_id"]) in valid_keys
    ]
    assert_same_rows(augmented_df.select(plan_df.columns), expected)
    tensors = np.array([row["tensor"] for row in read_stored_tensors(spark, tmp_path)])
    pixels = tensors.reshape(-1, 3, 5, 4).transpose(0, 2, 3, 1) * STDS + MEANS
    assert -1e-5 < pixels.min() < pixels.max() < 1 + 1e-5


def test_180_degree_rotation_flips_both_axes_of_selected_images_only(
    spark, odd_dir, tmp_path
):
    configuration = {
        "rotation": {
            "enabled": True,
            "chance": 0.5,
            "ranges": {"rotation_degrees": (180, 180)},
        }
    }
    images.augment_images(
        spark, odd_dir, configuration=configuration, out_dir=str(tmp_path)
    )
    original_tensors = {
        (row["label"], row["row_id"]): row["tensor"]
        for row in load_pool_images(odd_dir)
    }
    for row in read_stored_tensors(spark, tmp_path):
        direction = -1 if row["rotation_degrees"] else 1
        expected = original_tensors[row["label"], row["row_id"]][
            :, ::direction, ::direction
        ]
        np.testing.assert_allclose(row["tensor"], expected.ravel(), atol=1e-5)


def test_class_folders_load_as_full_batches_of_augmented_tensors(
    spark, study_dir, tmp_path
):
    rows = collect_rows(
        images.load_class_folder_batches(spark, study_dir, out_dir=str(tmp_path))
    )
    samples = query_duckdb(
        study_dir,
        f"FROM ({images_sql.CLASS_FOLDER_SAMPLES}) JOIN image_files USING (file_path)",
    )
    decoded = {
        row["file_path"]: (row["label"], *decode_bytewise(row["content"]))
        for row in samples
    }
    rejected = {
        row["file_path"]: row["reason"]
        for row in read_stored_rows(spark, tmp_path / "quarantine")
    }
    assert rejected == {
        path: status for path, (_, status, _, _) in decoded.items() if status != "ok"
    }
    assert sorted(row["file_path"] for row in rows) == sorted(
        set(decoded) - set(rejected)
    )

    for row in rows:
        label, _, _, pixels = decoded[row["file_path"]]
        normalised = (pixels / 255 - MEANS) / STDS
        cropped = normalised[row["crop_top"] :, row["crop_left"] :][
            : row["crop_height"], : row["crop_width"]
        ]
        assert (row["label"], row["height"], row["width"]) == (
            label,
            *normalised.shape[:2],
        )
        assert row["plain_mean"] == pytest.approx(normalised.mean())
        assert cropped.shape[:2] == (row["crop_height"], row["crop_width"])
        assert (row["crop_height"] + 0.5) * (row["crop_width"] + 0.5) >= 0.7 * row[
            "height"
        ] * row["width"]
        assert (
            row["rotated"]
            or row["jittered"]
            or row["blurred"]
            or abs(row["augmented_mean"] - cropped.mean()) < 0.05
        )
    for flag, probability in {"rotated": 0.4, "jittered": 0.2, "blurred": 0.2}.items():
        assert abs(fmean(row[flag] for row in rows) - probability) < 5 * math.sqrt(
            probability * (1 - probability) / len(rows)
        )
    for split_rows in group_rows_by(rows, "split_name").values():
        assert sorted(row["batch_num"] for row in split_rows) == [
            i // 24 for i in range(len(split_rows))
        ]


def test_configured_size_applies_to_all_class_folder_tensors(spark, odd_dir, tmp_path):
    configuration = {"blur": AUGMENTATION["blur"] | {"size": (9, 7)}}
    batches_df = images.load_class_folder_batches(
        spark, odd_dir, configuration=configuration, out_dir=str(tmp_path)
    )
    assert {row.crop_top for row in batches_df.collect()} == {None}
    assert {
        len(row["tensor"]) for row in read_stored_rows(spark, tmp_path / "tensors")
    } == {4 * 3 * 9 * 7}


@pytest.fixture
def picture() -> np.ndarray:
    return np.random.default_rng(0).random((1, 3, 6, 6), np.float32)


def to_single_element_arrays(*values: float) -> list[np.ndarray]:
    return [np.array([value]) for value in values]


def test_crop_resizes_selected_corner_to_input_size(picture):
    np.testing.assert_allclose(
        warps.crop(picture, *to_single_element_arrays(1, 0.2, 0.3, 0.9)),
        picture,
        atol=1e-6,
    )
    ramp = np.add.outer(10 * np.arange(8), np.arange(8)).astype(np.float32)[None, None]
    cropped = warps.crop(ramp, *to_single_element_arrays(0.25, 0, 1, 0))[
        0, 0, 1:-1, 1:-1
    ]
    pixel_centres = np.arange(1, 7) / 2 - 0.25
    np.testing.assert_allclose(
        cropped, np.add.outer(10 * (4 + pixel_centres), pixel_centres), atol=1e-4
    )


def test_downsampling_is_antialiased():
    stripes = np.tile(np.float32([1, 0, 0, 0]), (2, 1, 40, 10))
    assert warps.resize(stripes, (7, 5))[..., 1:-1] == pytest.approx(
        np.full((2, 1, 7, 3), 0.25)
    )


def test_rotation_is_anticlockwise_with_black_corners(picture):
    np.testing.assert_array_equal(
        warps.rotate(picture, *to_single_element_arrays(90)),
        np.rot90(picture, axes=(2, 3)),
    )
    assert not warps.rotate(picture, *to_single_element_arrays(45))[..., ::5, ::5].any()


def test_colour_jitter_applies_each_factor_independently(picture):
    grey = 0.299 * picture[:, 0] + 0.587 * picture[:, 1] + 0.114 * picture[:, 2]
    hsv = (colorsys.rgb_to_hsv(*pixel) for pixel in picture.reshape(3, -1).T)
    hue_shifted = np.transpose(
        [colorsys.hsv_to_rgb((h - 0.15) % 1, s, v) for h, s, v in hsv]
    ).reshape(picture.shape)
    expected_by_factors = {
        (2, 1, 1, 0): np.minimum(2 * picture, 1),
        (1, 0, 1, 0): grey.mean(),
        (1, 1, 0, 0): grey,
        (1, 1, 1, -0.15): hue_shifted,
    }
    for factors, expected in expected_by_factors.items():
        assert (
            abs(
                warps.jitter(picture, *to_single_element_arrays(*factors)) - expected
            ).max()
            < 1e-5
        )


def test_blur_impulse_response_is_gaussian():
    impulse = np.zeros((1, 3, 5, 7), np.float32)
    impulse[..., 2, 3] = 1
    kernel = np.exp([-0.5, 0, -0.5]) / np.exp([-0.5, 0, -0.5]).sum()
    np.testing.assert_allclose(
        warps.blur(impulse, *to_single_element_arrays(3, 1))[0, 0, 1:4, 2:5],
        np.outer(kernel, kernel),
        atol=1e-6,
    )


def test_greyscale_augmentation_matches_equivalent_rgb():
    rng = np.random.default_rng(0)
    steps = get_enabled_steps(AUGMENTATION)
    grey = rng.random((200, 1, 12, 8), np.float32)
    plan = sample_plan(steps, 200, rng)
    augmented_grey, augmented_rgb = (
        warps.normalise(apply_plan(stack, steps, plan))
        for stack in (grey, grey.repeat(3, axis=1))
    )
    np.testing.assert_allclose(augmented_grey, augmented_rgb, atol=1e-5)
