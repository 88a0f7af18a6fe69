import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import write_part
from tidegauge import cli
from tidegauge.queries.catalog import APPLICATION_UPLOAD_LAYOUT, path, table
from tidegauge.settings import DriftSettings, ModelSettings, Settings, SplitSettings

EXAMPLE_CONFIG = (
    Path(__file__).parents[1] / "examples" / "loan_approval.toml"
).read_text()


def test_example_config_matches_defaults():
    settings = Settings.from_toml(EXAMPLE_CONFIG)
    assert settings == Settings(
        settings.features, SplitSettings(), ModelSettings(), DriftSettings()
    )


@pytest.mark.parametrize(
    "text",
    [
        "[model]\nmodel_type = 'perceptron'",
        "[model]\nthreshold = 1.5",
        "[model]\nn_estimators = 0",
        "[model]\ndepth = 3",
        "[features]\nnumeric = ['x']\ncategorical = ['x']",
        "[features]\nnumeric = ['y']\ntarget = 'y'",
        "[unknown]",
        "not toml",
    ],
)
def test_rejects_invalid_settings(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)


def test_model_settings_accept_aliases():
    assert Settings.from_toml("[model]\nepochs = 7").model == ModelSettings(
        n_estimators=7
    )
    assert ModelSettings("Random_Forest").model_type == "random_forest"
    assert ModelSettings("XGBoost").model_type == "boosted_trees"


def test_end_to_end_from_csv_to_markdown_report(spark, medium_tables, tmp_path, capsys):
    def run_cli(command, exit_code=0, **options):
        flags = [
            part
            for name, value in options.items()
            for part in (f"--{name.replace('_', '-')}", str(value))
        ]
        assert cli.main([command, *flags]) == exit_code
        return json.loads(capsys.readouterr().out or "null")

    fields = {**APPLICATION_UPLOAD_LAYOUT.text, **APPLICATION_UPLOAD_LAYOUT.numeric}
    loans = (
        table(spark, medium_tables, "loan_applications")
        .select(*fields)
        .toDF(*fields.values())
    )
    history, batch, model, output = (
        tmp_path / name for name in ("history.csv", "batch.csv", "model", "out")
    )
    loans.toPandas().to_csv(history, index=False, lineterminator="\r\n")
    loans.withColumn("LoanAmount", F.col("LoanAmount") * 1000).drop(
        "Loan_Status"
    ).toPandas().to_csv(batch, index=False)
    settings = tmp_path / "settings.toml"
    strict_settings = tmp_path / "strict.toml"
    settings.write_text(
        EXAMPLE_CONFIG.replace("n_estimators = 100", "n_estimators = 3")
    )
    strict_settings.write_text(
        EXAMPLE_CONFIG.replace("min_roc_auc = 0.75", "min_roc_auc = 0.999")
    )

    assert (
        run_cli("describe", data=history, settings=settings).items()
        >= {"row_count": 6000, "column_count": 13}.items()
    )
    assert run_cli("load", paths=batch, output=output, settings=settings) == {"ok": 1}
    assert run_cli("split", data=history, output=output, settings=settings) == {
        "train": 4200,
        "val": 900,
        "test": 900,
    }
    split_sizes = run_cli("ingest", data=history, model=model, settings=settings)
    assert run_cli("train", model=model, settings=settings)["trees_kept"] == 3
    assert (
        run_cli(
            "evaluate", cli.EXIT_GATE_FAILED, model=model, settings=strict_settings
        )["baseline_rows"]
        is None
    )
    assert (
        run_cli("evaluate", model=model, settings=settings)["baseline_rows"]
        == split_sizes["train"]
    )
    assert run_cli("score", data=batch, model=model, output=output, ids="Loan_ID") == {
        "scores": 6000
    }
    assert run_cli(
        "prepare", data=batch, model=model, output=output, keep="Loan_ID"
    ) == {"rows": 6000}
    assert (
        run_cli(
            "detect",
            data=output / "prepared",
            baseline=model / "baseline.json",
            output=output,
        )["drifted"]
        == 1
    )

    baseline = tmp_path / "raw_baseline.json"
    assert run_cli(
        "log-baseline", data=history, baseline=baseline, settings=settings
    ) == {"features": 11}
    assert (
        run_cli("monitor", data=batch, baseline=baseline, model=model, output=output)[
            "critical"
        ]
        == 1
    )
    incident_id = spark.read.parquet(str(output / "reports")).first().incident_id
    report = Path(
        run_cli("export-report", output=output, incident_id=incident_id)["path"]
    ).read_text(encoding="utf-8")
    assert "`LoanAmount`: its mean increased by 99900.0%" in report

    explained = run_cli(
        "explain",
        incidents=output / "payloads",
        data=batch,
        baseline=baseline,
        output=tmp_path / "again",
    )
    assert explained == {"CRITICAL": 2}

    incident_log_path = path(medium_tables, "incident_log")
    assert (
        sum(run_cli("report", incidents=incident_log_path, output=output).values())
        == run_cli("investigate", incidents=incident_log_path, output=output)[
            "investigations"
        ]
    )
    run_cli(
        "detect",
        cli.EXIT_BAD_INPUT,
        data=batch,
        baseline=tmp_path / "absent.json",
        output=output,
    )


def test_watch_processes_only_new_files(spark, tmp_path, capsys):
    values = [{"x": float(x)} for x in range(100)]
    write_part(tmp_path, "train", values, "x double")
    baseline_args = ["--baseline", str(tmp_path / "baseline.json")]
    cli.main(
        ["log-baseline", "--data", str(tmp_path / "train.parquet"), *baseline_args]
    )
    for day, rows in enumerate([values, values[:20]]):
        write_part(
            tmp_path / "in",
            f"day-{day}",
            [row | {"day": day} for row in rows],
            "day int, x double",
        )
        capsys.readouterr()
        cli.main(
            [
                "watch",
                "--data",
                str(tmp_path / "in"),
                "--output",
                str(tmp_path),
                "--batch-keys",
                "day",
                *baseline_args,
            ]
        )
        assert json.loads(capsys.readouterr().out) == {
            "batches": day + 1,
            "drifted": day,
        }
