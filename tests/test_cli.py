import pyarrow.parquet as pq
import pytest

from evenkeel import cli
from evenkeel.plans import matching, tuning


def test_lists_and_describes_jobs(capsys):
    cli.main([])
    assert {"balance_controls", "sweep", "stream_phase_metrics"} <= set(
        capsys.readouterr().out.split()
    )
    cli.main(["balance_controls"])
    assert "seed=13" in capsys.readouterr().out


def test_parses_settings_as_json_except_string_parameters():
    assignments = ["ratio=0.5", 'features=["race"]', "out_dir=2024"]
    expected = {"ratio": 0.5, "features": ["race"], "out_dir": "2024"}
    assert cli.parse_settings(matching.balance_controls, assignments) == expected
    assert cli.parse_settings(tuning.sweep, ["balanced=false", "monitor=auc"]) == {
        "balanced": False,
        "monitor": "auc",
    }


def test_rejects_unknown_setting_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["pool_sizes", "anywhere", "colour=red"])
    assert "colour" in capsys.readouterr().err


def test_runs_job_and_writes_result(spark, odd_dir, tmp_path):
    cli.main(
        ["pool_sizes", odd_dir, "proportion=1", "--result", str(tmp_path / "result")]
    )
    train_row = pq.read_table(tmp_path / "result").to_pylist()[0]
    assert train_row["n_draw"] == train_row["n_cases"] > 0
