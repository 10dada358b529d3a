import numpy as np
import pytest

from evenkeel.learning.image_model import ImageModel
from evenkeel.learning.linear import LinearHead
from evenkeel.plans import images, networks
from tests.odd_study import START_TIME
from tests.support import (
    assert_same_rows,
    encode_png,
    collect_rows,
    read_stored_rows,
    write_tables,
)


class BrightestPixelsModel(ImageModel):
    """Minimal custom model: a linear head on the four brightest pixels, centered on the image mean."""

    logits, step = LinearHead.logits, LinearHead.step

    def initial_weights(self, sets, set_ids):
        return {set_id: np.zeros(5) for set_id in set_ids}

    def inputs(self, features, rng=None):
        pixels = np.sort(
            super().inputs(features, rng).mean(axis=1).reshape(len(features), -1)
        )
        return np.column_stack(
            [pixels[:, -4:] - pixels.mean(axis=1, keepdims=True), np.ones(len(pixels))]
        )


def test_feature_extraction_applies_custom_network_to_every_readable_image(
    spark, odd_dir
):
    def extract_corner_features(tensors):
        return tensors[:, :, 0, 0], np.full(
            len(tensors), tensors.shape[2] / tensors.shape[3]
        )

    features_df = networks.extract_backbone_features(
        spark, odd_dir, network=extract_corner_features, size=(30, 20)
    )
    columns = ["file_path", "status"]
    assert_same_rows(
        features_df.select(columns),
        collect_rows(images.image_decode_audit(spark, odd_dir).select(columns)),
    )
    results = {
        (row.status == "ok", len(row.features or ()), row.logit)
        for row in features_df.collect()
    }
    assert results == {(True, 3, 1.5), (False, 0, None)}


def test_fine_tuning_reduces_loss_and_keeps_best_epoch_per_bootstrap(
    spark, study_dir, tmp_path
):
    model = BrightestPixelsModel(size=(12, 8))
    results = collect_rows(
        networks.finetune_image_classifier(
            spark, study_dir, model=model, out_dir=str(tmp_path)
        )
    )
    checkpoints = {
        row["boot_num"]: row
        for row in read_stored_rows(spark, tmp_path / "checkpoints")
    }
    assert sorted(row["boot_num"] for row in results) == list(range(5))
    for row in results:
        losses = [
            metrics["loss"] for metrics in checkpoints[row["boot_num"]]["history"]
        ]
        assert len(losses) == 20 and row["best_epoch"] == np.argmin(losses)
        assert (
            row["val_loss"] == pytest.approx(min(losses))
            and row["val_loss"] < losses[0]
        )
        assert row["test_auc"] > 0.8
    assert len({tuple(row["weights"]) for row in checkpoints.values()}) == 5


def test_fine_tuning_is_deterministic_on_mixed_image_sizes(spark, odd_dir):
    options = {
        "balanced": False,
        "n_bootstraps": 1,
        "n_epochs": 2,
        "model": BrightestPixelsModel(size=(4, 4)),
    }
    first_run = collect_rows(
        networks.finetune_image_classifier(spark, odd_dir, **options)
    )
    assert_same_rows(
        networks.finetune_image_classifier(spark, odd_dir, **options), first_run
    )


def test_image_sweep_selects_run_with_high_validation_auc(spark, study_dir):
    options = {"n_random": 2, "n_guided": 1, "n_bootstraps": 2, "n_epochs": 2}
    rows = collect_rows(
        networks.image_sweep(
            spark, study_dir, model=BrightestPixelsModel(size=(12, 8)), **options
        )
    )
    expected_trainings = [
        (run_num, boot_num, run_num == 3)
        for run_num in (1, 2, 3)
        for boot_num in (0, 1)
    ]
    assert (
        sorted((row["run_num"], row["boot_num"], row["guided"]) for row in rows)
        == expected_trainings
    )
    best_rows = [row for row in rows if row["is_best"]]
    assert len(best_rows) == 2 and best_rows[0]["score"] == max(
        row["score"] for row in rows
    )
    assert all(row["val_auc"] > 0.8 for row in best_rows)


def encode_protobuf_field(field_number: int, *parts: bytes) -> bytes:
    """Encode a length-delimited protobuf field. The payload must be under 128 bytes."""
    payload = b"".join(parts)
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_channel_mean_model() -> bytes:
    """Build an ONNX model that outputs per-channel means as features and their mean as the logit."""
    float_tensor_type = encode_protobuf_field(2, encode_protobuf_field(1, b"\x08\x01"))
    pool_node = encode_protobuf_field(
        1,
        encode_protobuf_field(1, b"x"),
        encode_protobuf_field(2, b"f"),
        encode_protobuf_field(4, b"GlobalAveragePool"),
    )
    axes_attribute = encode_protobuf_field(
        5, encode_protobuf_field(1, b"axes"), b"\x40\x01\xa0\x01\x07"
    )
    reduce_node = encode_protobuf_field(
        1,
        encode_protobuf_field(1, b"f"),
        encode_protobuf_field(2, b"z"),
        encode_protobuf_field(4, b"ReduceMean"),
        axes_attribute,
    )
    graph_io = [
        encode_protobuf_field(
            field_number, encode_protobuf_field(1, name), float_tensor_type
        )
        for field_number, name in ((11, b"x"), (12, b"f"), (12, b"z"))
    ]
    return (
        b"\x08\x08"
        + encode_protobuf_field(8, b"\x10\x0d")
        + encode_protobuf_field(
            7, pool_node, reduce_node, encode_protobuf_field(2, b"g"), *graph_io
        )
    )


def test_feature_extraction_supports_onnx_backbone(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "means.onnx").write_bytes(build_channel_mean_model())
    pngs = [encode_png(np.full((3, 5, 1), grey), 0) for grey in range(5)]
    files = [
        {"file_path": str(grey), "modified_at": START_TIME, "content": png}
        for grey, png in enumerate(pngs)
    ]
    data_dir = write_tables(tmp_path, image_files=files)
    options = {"network": f"{data_dir}/means.onnx", "size": (12, 8), "batch_size": 2}
    feature_rows = networks.extract_backbone_features(
        spark, data_dir, **options
    ).collect()
    assert len(feature_rows) == 5
    for row in feature_rows:
        means = (int(row.file_path) / 255 - np.array([0.485, 0.456, 0.406])) / [
            0.229,
            0.224,
            0.225,
        ]
        assert (*row.features, row.logit) == pytest.approx(
            (*means, means.mean()), abs=1e-5
        )
