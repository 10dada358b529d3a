"""Small edge-case study tables. All people, paths and log lines are synthetic, and many are deliberately malformed."""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from itertools import product
from math import inf, nan
from random import Random

import numpy as np

from evenkeel.sources.catalog import CASE_FIELDS, CONTROL_FIELDS
from evenkeel.study import IMAGE_BASE, METRICS, SPLITS
from tests.support import encode_png

START_TIME = datetime(2024, 3, 4, tzinfo=UTC)
MONITOR_METRICS = {
    "a_bal": "loss",
    "a_no_bal": "loss",
    "007": "auc",
    "b/é: 50%": "f1",
    "idle": "acc",
}
LOGGING_MODELS = [*list(MONITOR_METRICS)[:4], "unknown"]
RACES = (
    ["White"] * 8
    + ["Black"] * 5
    + ["white", "Asian ", "Didn't say", 'Other ("x"), y', "é", "é", "nan", "", None]
)
FACTOR_LISTS = ["[0.0, 1.0]"] * 12 + [
    "[1.0, 0.0]",
    "[0, 1]",
    "[]",
    "",
    "[ 0.5,,0.0 ]",
    "[0.0, 0.0]",
    "[[0.0]]",
    None,
]

MALFORMED_CSV_LINES = [
    "",
    " ",
    "png_path,empi_anon",
    "/short.png,1,2",
    '/open.png,1,2,3,CC,"White,x,train,[0.0],p',
    '/after.png,1,2,3,CC,"White"x,x,train,[0.0],p',
    "/word.png,one,2,3,CC,White,x,train,[0.0],p",
    "/half.png,1,2,2.5,CC,White,x,train,[0.0],p",
    "/wide.png,1,2,2147483648,CC,White,x,train,[0.0],p",
    "/wider.png,9223372036854775808,2,3,CC,White,x,train,[0.0],p",
    "/padded.png, 1,2,3,CC,White,x,train,[0.0],p",
    "/plus.png,+1,2,3,CC,White,x,train,[0.0],p",
    "/arabic.png,١,2,3,CC,White,x,train,[0.0],p",
    "/long.png,1,2,3,CC,White,x,train,[0.0],p,1,2",
]
EDGE_CASE_CSV_LINES = [
    '#hash.png,-9223372036854775808,007,"2.0", CC ,"NA","""",#N/A N/A,"",back\\slash',
    ",,,,,,,,,",
    '"/quoted,.png",NaN,-0.0,<NA>,"a""""b",",",""",",na,"\\"," x "',
]
MALFORMED_JSON_LINES = [
    "",
    "worker stopped",
    "null",
    "[]",
    "3",
    '{"final": false, "params": {"learning_rate": 0.1',
]
EDGE_CASE_TUNING_LINES = [
    '{"final": false, "params": {}, "val_loss": 1, "val_auc": 1e999, "note": [1, {"val_f1": 2}]}',
    '{"final": false, "params": {"learning_rate": 0.002}, "val_loss": "0.1", "val_auc": "NaN", "val_f1": true}',
    ' {"params": {"learning_rate": 2e-3, "Dropout": 1}, "VAL_LOSS": 0.0, "val_loss": null, "final": false} ',
    '{"final": false, "params": {"learning_rate": 0.001}, "val_loss": 0.0} trailing',
    '{"final": false, "params": {}, "val_loss": 0.0}, {"final": false, "params": {}}',
    '[{"final": false, "params": {}, "val_loss": 0.0}]',
    "{'final': false, 'params': {}, 'val_loss': 0.0}",
    '{"final": "false", "params": {}, "val_loss": 0.0}',
    '{"final": 0, "params": {}, "val_loss": 0.0}',
    '{"final": false, "params": {"learning_rate": "0.1"}, "val_loss": 0.0}',
    '{"final": false, "params": {"learning_rate": null}, "val_loss": 0.0}',
    '{"final": false, "params": {"learning_rate": {"x": 1}}, "val_loss": 0.0}',
    '{"final": false, "params": [0.1], "val_loss": 0.0}',
    '{"final": false, "val_loss": 0.0}',
]
INVALID_RUN_NUMS = ["1", 1.5, None]
INVALID_COUNTS = [1.5, "1", None, {}, True]
EDGE_CASE_DEMOGRAPHICS = [
    {"run_num": 1, "boot_num": 0, "demographics": {}},
    {"run_num": 1, "demographics": {"pos": {"train": {"race": {"A": 1}}}}},
    *(
        {
            "run_num": run,
            "boot_num": 0,
            "demographics": {"pos": {"val": {"race": {"A": 1}}}},
        }
        for run in INVALID_RUN_NUMS
    ),
    *(
        {
            "run_num": 1,
            "boot_num": 0,
            "demographics": {"neg": {"val": {"race": {"A": 2}}}, "pos": invalid},
        }
        for invalid in (
            3,
            None,
            {"train": []},
            *({"train": {"race": {"A": n, "B": 1}}} for n in INVALID_COUNTS),
        )
    ),
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    random = Random(seed)
    cases = _make_manifest(random, "pos", 150)
    controls = _make_manifest(random, "neg", 500)
    return {
        "case_manifest": cases,
        "control_manifest": controls,
        "manifest_lines": _make_deliveries(random),
        "image_files": _make_image_files(random),
        "image_features": _make_vectors(random),
        "predictions": _add_duplicates(random, _make_predictions(random)),
        "epoch_metrics": _add_duplicates(random, _make_epoch_metrics(random)),
        "tuning_log": _make_log(random, _make_tuning_lines),
        "demographics_log": _make_log(random, _make_demographics_lines),
        "experiments": [
            make_experiment(name, monitor_metric=monitor)
            for name, monitor in MONITOR_METRICS.items()
        ],
        "model_heads": [
            {
                "model_name": name,
                "weights": [random.gauss(0, scale) for _ in range(16)],
                "bias": scale / 2,
            }
            for name, scale in (("007", 1.0), ("b/é: 50%", 1000.0), ("flat", 0.0))
        ],
    }


def make_experiment(name: str, **overrides) -> dict:
    return {
        "model_name": name,
        "model_type": name[0],
        "test_tag": "t",
        "balanced": "no_bal" not in name,
        "mask_key": {"a": "0_0", "0": "0_5"}.get(name[0], "1"),
        "random_state": ord(name[0]),
        "n_bootstraps": 3,
        "epochs_per_run": 4,
        "batch_size": 8,
        "n_random": 2,
        "n_guided": 1,
        "lr_low": 0.00001,
        "lr_high": 0.01,
        "monitor_metric": "loss",
    } | overrides


def _make_manifest(random: Random, class_name: str, n_rows: int) -> list[dict]:
    rows = []
    for row_id in random.sample(range(-5, n_rows + 20), n_rows):
        image_id = random.randrange(n_rows)
        path = f"/data/images/set_a/0_0/train/{class_name}/{image_id}.png"
        edge_case_paths = [
            f"/old{path}",
            f"${path}",
            f" /x{path}/data/images $",
            "/Data/Images/y$$",
            "",
            None,
        ]
        rows.append(
            {
                "row_id": row_id,
                "png_path": random.choice(
                    [f"/{class_name}/{image_id}.png"] * 20 + [None]
                ),
                "empi_anon": random.choice([None, 7, random.randrange(60)]),
                "acc_anon": random.choice([None, 7, 7, *random.sample(range(120), 6)]),
                "tissueden": random.choice([2, 2, 3, 3, 3, -1, None]),
                "view_position": random.choice(["CC"] * 4 + ["MLO"] * 3 + [None]),
                "race": random.choice(RACES + [f"only {class_name}"]),
                "ethnicity": random.choice(["X", "X", "X", "Y", None]),
                "assigned_split": random.choice(
                    ["train"] * 9 + ["val", "test"] * 4 + ["Train", "val ", "", None]
                ),
                "masked_factors": random.choice(FACTOR_LISTS),
                "masked_png_paths": random.choice(
                    [f"/old{path}$/old/data/images/other.png"] * 15 + edge_case_paths
                ),
                "include_in_tuning": random.choice([1] * 7 + [0, 2, None]),
            }
        )
    return rows


def _make_deliveries(random: Random) -> list[dict]:
    rows = []
    for prefix, file_num in product(("cases", "controls", "casesX", "Cases"), range(3)):
        fields, line_suffix = (
            (CONTROL_FIELDS, ",1") if prefix == "controls" else (CASE_FIELDS, "")
        )
        buffer = io.StringIO()
        manifest_rows = _make_manifest(
            random, "neg" if prefix == "controls" else "pos", 20
        )
        csv.writer(buffer).writerows(
            [row[name] for name in fields] for row in manifest_rows
        )
        lines = [
            "",
            *buffer.getvalue().splitlines(),
            *(line + line_suffix for line in MALFORMED_CSV_LINES + EDGE_CASE_CSV_LINES),
        ]
        file_metadata = {
            "file_name": f"{prefix}_{file_num}.csv",
            "received_at": START_TIME + timedelta(days=file_num < 2),
        }
        rows += [
            file_metadata | {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, 1)
        ]
    return rows


def _make_image_files(random: Random) -> list[dict]:
    edge_case_paths = [
        "val/é x/a.PNG",
        "val/Z/sub/b.jpeg",
        "val/pos/.webp",
        "val//c.png",
        "val/d.png",
        "val/tmp/e.png.tmp",
    ]
    train_paths = [
        *(f"train/pos/{n}.png" for n in range(140)),
        *(f"train/neg/{n}.png" for n in range(480)),
    ]
    paths = [*train_paths, *edge_case_paths, "Val/a/f.png"]
    files = []
    for path in paths:
        colour_type, n_channels = random.choice(
            [(0, 1), (0, 1), (2, 3), (3, 1), (4, 2), (6, 4)]
        )
        shape = (*random.choice([(4, 3), (4, 3), (1, 1), (2, 7)]), n_channels)
        samples = np.frombuffer(
            random.randbytes(int(np.prod(shape))), np.uint8
        ).reshape(shape)
        valid_png = encode_png(
            samples,
            colour_type,
            random.sample(range(5), 5),
            random.randbytes(768 * (colour_type == 3)),
        )
        content = random.choice([valid_png] * 30 + [None, b"", b"text", valid_png[:-3]])
        files.append(
            {
                "file_path": f"{IMAGE_BASE}/0_0/{path}",
                "modified_at": START_TIME,
                "content": content,
            }
        )
    return [
        *files,
        {
            "file_path": f"{IMAGE_BASE}/0_05/train/pos/g.png",
            "modified_at": START_TIME,
            "content": None,
        },
    ]


def _make_vectors(random: Random) -> list[dict]:
    rows = []
    for class_name, image_id in [
        *product(["pos"], range(145)),
        *product(["neg"], range(490)),
        ("unlisted", 0),
    ]:
        vector = [random.gauss(0.4 * (class_name == "pos"), 1) for _ in range(16)]
        invalid_vectors = [
            None,
            [],
            vector[1:],
            [*vector, 1.0],
            *([*vector[1:], value] for value in (None, nan, inf, -inf)),
        ]
        features = random.choice([vector] * 80 + [[0.0] * 16] * 4 + invalid_vectors)
        rows.append({"png_path": f"/{class_name}/{image_id}.png", "features": features})
    return rows


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.choices(rows, k=len(rows) // 10) + [rows[0]] * 50
    random.shuffle(rows)
    return rows


def _make_predictions(random: Random) -> list[dict]:
    rows = []
    for model, run_num, boot_num, epoch, phase in product(
        LOGGING_MODELS, (1, 4), (0, 1), (0, 2), SPLITS
    ):
        key = {
            "model_name": model,
            "run_num": run_num,
            "boot_num": boot_num,
            "epoch": epoch,
            "phase": phase,
        }
        batches = random.choice(
            [
                [],
                [0],
                [3],
                range(13),
                random.sample(range(45), 30),
                [0, 4095, 4096, 9000, 89_999],
            ]
        )
        labels = random.choice([(0, 1)] * 5 + [(0,), (1,)])
        for batch_num in batches:
            for item_num in random.choice([[0], range(4), [1, 31, 32, 63, 64, 700]]):
                edge_case_logits = [
                    None,
                    nan,
                    inf,
                    -inf,
                    0.0,
                    -0.0,
                    0.5,
                    0.5,
                    5000.0,
                    -5000.0,
                    1e-40,
                ]
                row = {
                    "batch_num": batch_num,
                    "item_num": item_num,
                    "row_id": random.choice(
                        [None, 3, 10**6, *random.sample(range(150), 9)]
                    ),
                    "label": random.choice(labels),
                    "logit": (
                        random.choice(edge_case_logits)
                        if random.random() < 0.3
                        else random.gauss(0, 2)
                    ),
                    "logged_at": START_TIME
                    + timedelta(
                        minutes=random.randrange(0, 300, 20),
                        microseconds=-(item_num % 2),
                    ),
                }
                rows.append(key | row)
    return rows


def _make_epoch_metrics(random: Random) -> list[dict]:
    rows = []
    for model, run_num in product(LOGGING_MODELS, range(1, 13)):
        test_phase_prefixes = random.choice([["val"]] * 5 + [["test"], ["val", "test"]])
        for boot_num in random.sample(range(5), random.randint(1, 4)):
            epochs = random.choice([[0], range(5), [0, 3, 4095, 4096, 70_000]])
            epoch_phases = [
                (epoch, phase, phase) for epoch in epochs for phase in ("train", "val")
            ]
            epoch_phases += product(
                random.choice([[], epochs[-1:], epochs[-2:]]),
                ["test"],
                test_phase_prefixes,
            )
            for (epoch, phase, prefix), name in product(
                epoch_phases, [*METRICS, 'Loss "2"']
            ):
                typical_values = [random.random() for _ in range(9)]
                value = random.choice(
                    [None, nan, inf, -inf, 0.0, *[0.25, 0.5] * 6, *typical_values]
                )
                row = {
                    "model_name": model,
                    "run_num": run_num,
                    "boot_num": boot_num,
                    "epoch": epoch,
                    "phase": phase,
                }
                row |= {"metric": f"{prefix}_{name}", "metric_value": value}
                row["logged_at"] = START_TIME + timedelta(random.random())
                if random.random() < 0.85:
                    rows.append(
                        row
                        | {
                            "learning_rate": random.choice(
                                [None, 1e-05, 0.004][: 1 + run_num % 3]
                            )
                        }
                    )
    return rows


def _make_log(random: Random, make_lines) -> list[dict]:
    rows = []
    for model in LOGGING_MODELS:
        line_no = -10
        for text in make_lines(random):
            for _ in range(random.choice([1, 1, 1, 2, 3])):
                line_no += random.choice([1, 1, 1, 2, 3000, 9000])
                rows.append(
                    {"model_name": model, "line_no": line_no, "line_text": text}
                )
    random.shuffle(rows)
    return rows


def _make_tuning_lines(random: Random) -> list[str]:
    lines = []
    for _ in range(25):
        params = [
            ("learning_rate", random.choice([0.001, 0.002, 0.01])),
            *random.choice([[], [("dropout", 1)]]),
        ]
        for _ in range(random.randint(1, 6)):
            is_final = random.random() < 0.1
            prefix = "test" if is_final else "val"
            metrics = {
                f"{prefix}_{name}": random.choice([0.5, nan, random.random()])
                for name in METRICS
            }
            logged_params = {
                name: random.choice([value, float(value)])
                for name, value in random.sample(params, len(params))
            }
            logged_metrics = dict(random.sample(list(metrics.items()), 5))
            lines.append(
                json.dumps(
                    {"final": is_final, "params": logged_params, **logged_metrics}
                )
            )
    for text in MALFORMED_JSON_LINES + EDGE_CASE_TUNING_LINES + random.sample(lines, 5):
        lines.insert(random.randrange(len(lines)), text)
    return lines


def _make_demographics_lines(random: Random) -> list[str]:
    def make_nested_counts(*keys_by_level: list[str]) -> dict | int:
        if not keys_by_level:
            return random.choice([0, 0, 1, 5, 3 * 10**9])
        return {
            key: make_nested_counts(*keys_by_level[1:])
            for key in keys_by_level[0]
            if random.random() < 0.8
        }

    keys_by_level = [
        ["pos", "neg", "other"],
        ["train", "a.b"],
        ["race", ""],
        ["é", "é", 'say "x"\\', "😀"],
    ]
    records = [
        {
            "boot_num": 0,
            "demographics": make_nested_counts(*keys_by_level),
            "run_num": n // 2,
            "note": [n],
        }
        for n in range(8)
    ]
    lines = [
        json.dumps(record, ensure_ascii=random.random() < 0.5)
        for record in records + EDGE_CASE_DEMOGRAPHICS
    ]
    return [*lines, lines[0] + "}", lines[1][:-1], *MALFORMED_JSON_LINES]
