"""The command line: one command per job. Each prints a JSON summary of what it did."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidegauge import storage
from tidegauge.operators.splitting import TEST, TRAIN, VAL, split_shapes
from tidegauge.operators.uploads import UploadLayout
from tidegauge.plans import (
    evaluation,
    lifecycle,
    loading,
    monitoring,
    scoring,
    training,
)
from tidegauge.plans import ingest as ingestion
from tidegauge.session import build_session
from tidegauge.settings import FeatureSpec, Settings
from tidegauge.sources import files, reports
from tidegauge.sources.baselines import BASELINE_FILE
from tidegauge.streaming.drift import DriftMonitor

EXIT_BAD_INPUT = 1
EXIT_GATE_FAILED = 3
BATCH_COUNTS = ("count(*) AS batches", "count_if(has_drift) AS drifted")

# Each command's options are derived from its function signature; parameters without a default are required.
OPTIONS = {
    "data": {"help": "a CSV or Parquet file or folder"},
    "paths": {"nargs": "+", "help": "CSV or Parquet files"},
    "output": {"help": "the folder to write to"},
    "model": {
        "help": "a model's folder or, for investigations, a model registry table"
    },
    "baseline": {"help": "a JSON baseline, or a table of baselines by model_id"},
    "incidents": {"help": "a table of incidents, or JSON payloads"},
    "train_data": {
        "help": "prepared training data; by default the train split in the model's folder"
    },
    "val_data": {
        "help": "prepared validation data; by default the val split in the model's folder"
    },
    "test_data": {
        "help": "prepared test data; by default the test split in the model's folder"
    },
    "ids": {"nargs": "+", "help": "the columns that identify a row"},
    "keep": {"nargs": "+", "help": "columns to keep beside the features"},
    "every": {
        "help": "keep running and look for new files at this interval, such as '5 minutes'"
    },
    "batch_keys": {"nargs": "+", "help": "the columns that identify a batch"},
    "incident_id": {"help": "the incident to export the report on"},
    "to": {
        "help": "the file to write; by default one in the output folder that is named after the incident"
    },
}


def describe(spark: SparkSession, settings: Settings, data: str) -> dict:
    """Count a table's rows, columns and missing cells, and check its required columns."""
    return files.file_metadata(spark, data, settings.features.required).first().asDict()


def load(
    spark: SparkSession, settings: Settings, paths: Sequence[str], output: str
) -> dict:
    """Add the rows of acceptable files to one typed table, and log the refused ones."""
    spec = settings.features
    text_columns = [
        name for name in (spec.id_column, *spec.categorical, spec.target) if name
    ]
    layout = UploadLayout(
        spec.required,
        {name: name for name in text_columns},
        {name: name for name in spec.numeric},
    )
    return dict(
        loading.load_data_files(spark, paths, output, layout)
        .groupBy("status")
        .count()
        .collect()
    )


def split(spark: SparkSession, settings: Settings, data: str, output: str) -> dict:
    """Save a table unchanged in train, validation and test splits."""
    return {
        row.split: row.row_count
        for row in ingestion.split_and_save(spark, data, output, settings).collect()
    }


def ingest(spark: SparkSession, settings: Settings, data: str, model: str) -> dict:
    """Save prepared splits and the fitted preprocessor in a model's folder."""
    return {
        row.split: row.row_count
        for row in split_shapes(
            ingestion.ingest(spark, data, model, settings)
        ).collect()
    }


def train(
    spark: SparkSession,
    settings: Settings,
    model: str,
    train_data: str | None = None,
    val_data: str | None = None,
) -> dict:
    """Train a classifier on prepared data and save it in a model's folder."""
    if not train_data:
        train_data = ingestion.split_path(model, TRAIN)
        val_data = val_data or ingestion.split_path(model, VAL)
    run = training.train(spark, train_data, model, settings, val_data)
    return {name: run.record[name] for name in ("model_path", "trees_kept")} | {
        "elapsed_seconds": run.elapsed_seconds
    }


def evaluate(
    spark: SparkSession,
    settings: Settings,
    model: str,
    test_data: str | None = None,
    train_data: str | None = None,
    baseline: str | None = None,
) -> dict:
    """Measure a saved model, and write its baseline if it passes the gate."""
    return evaluation.evaluate_model(
        spark,
        model,
        test_data or ingestion.split_path(model, TEST),
        train_data or ingestion.split_path(model, TRAIN),
        baseline or storage.join(model, BASELINE_FILE),
        settings,
    )


def build(spark: SparkSession, settings: Settings, data: str, model: str) -> dict:
    """Ingest, train, evaluate and check the test split for drift, going on where a stopped run left off."""
    return lifecycle.run_model_lifecycle(spark, data, model, settings)


def log_baseline(
    spark: SparkSession, settings: Settings, data: str, baseline: str
) -> dict:
    """Profile a table and save the result as a JSON baseline."""
    baseline_df = evaluation.log_baseline(spark, data, baseline, settings.features)
    return {"features": baseline_df.select("feature").distinct().count()}


def prepare(
    spark: SparkSession, data: str, model: str, output: str, keep: Sequence[str] = ()
) -> dict:
    """Fill, scale and encode raw rows with a saved preprocessor."""
    return {"rows": scoring.prepare_table(spark, data, model, output, keep).count()}


def score(
    spark: SparkSession, data: str, model: str, output: str, ids: Sequence[str]
) -> dict:
    """Score raw rows with a saved preprocessor and model."""
    return {"scores": scoring.score_table(spark, data, model, output, ids).count()}


def detect(
    spark: SparkSession,
    settings: Settings,
    data: str,
    baseline: str,
    output: str,
    batch_keys: Sequence[str] = (),
) -> dict:
    """Check batches against their baseline and save one incident per batch."""
    incidents_df = monitoring.detect_drift(
        spark, data, baseline, output, settings, batch_keys
    )
    return incidents_df.selectExpr(*BATCH_COUNTS).first().asDict()


def investigate(
    spark: SparkSession,
    incidents: str,
    output: str,
    model: str | None = None,
    baseline: str | None = None,
) -> dict:
    """Save an investigation record for every incident."""
    return {
        "investigations": monitoring.investigate_incidents(
            spark, incidents, output, model, baseline
        ).count()
    }


def report(
    spark: SparkSession,
    incidents: str,
    output: str,
    model: str | None = None,
    baseline: str | None = None,
) -> dict:
    """Save a Markdown report on every incident."""
    reports_df = monitoring.write_reports(spark, incidents, output, model, baseline)
    return dict(reports_df.groupBy("severity").count().collect())


def explain(
    spark: SparkSession,
    incidents: str,
    output: str,
    model: str | None = None,
    baseline: str | None = None,
    data: str | None = None,
    batch_keys: Sequence[str] = (),
) -> dict:
    """Investigate and report on stored incidents, describing their shifts from their batches' rows if given."""
    findings_df = monitoring.explain_incidents(
        spark, incidents, output, model, baseline, data, batch_keys
    )
    return dict(findings_df.groupBy("severity").count().collect())


def monitor(
    spark: SparkSession,
    settings: Settings,
    data: str,
    baseline: str,
    output: str,
    batch_keys: Sequence[str] = (),
    model: str | None = None,
) -> dict:
    """Detect drift, then investigate and report on the drifted batches."""
    batches_df = monitoring.monitor(
        spark, data, baseline, output, settings, batch_keys, model
    )
    return (
        batches_df.selectExpr(
            *BATCH_COUNTS, "count_if(severity = 'CRITICAL') AS critical"
        )
        .first()
        .asDict()
    )


def watch(
    spark: SparkSession,
    settings: Settings,
    data: str,
    baseline: str,
    output: str,
    batch_keys: Sequence[str],
    every: str | None = None,
) -> dict:
    """Follow a growing folder and keep each batch's verdict current, reading only files that are new."""
    stream_df = files.read_stream(spark, data, files.read_table(spark, data).schema)
    job = DriftMonitor(
        spark,
        output,
        monitoring.load_detector(stream_df, baseline, settings, batch_keys),
    )
    job.start(stream_df, every).awaitTermination()
    return job.result().selectExpr(*BATCH_COUNTS).first().asDict()


def export_report(
    spark: SparkSession, output: str, incident_id: str, to: str | None = None
) -> dict:
    """Write one saved report as a Markdown file."""
    return {"path": reports.export_report(spark, output, incident_id, to)}


COMMANDS = (
    describe,
    load,
    split,
    ingest,
    train,
    evaluate,
    build,
    log_baseline,
    prepare,
    score,
    detect,
    investigate,
    report,
    explain,
    monitor,
    watch,
    export_report,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using the module and command docstrings as help text."""
    parser = argparse.ArgumentParser(prog="tidegauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name == "settings":
                subparser.add_argument(
                    "--settings", help="a TOML file with the features and parameters"
                )
            elif name in OPTIONS:
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **kwargs, **OPTIONS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 for invalid input and 3 for a model that fails the quality gate."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidegauge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if "settings" in arguments:
            arguments["settings"] = _read_settings(spark, arguments["settings"])
        summary = arguments.pop("command")(spark, **arguments)
    except (FileNotFoundError, ValueError) as error:
        print(f"tidegauge: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT
    print(json.dumps(summary, indent=2))
    return EXIT_GATE_FAILED if summary.get("is_valid") is False else 0


def _read_settings(spark: SparkSession, path: str | None) -> Settings:
    if not path:
        return Settings(FeatureSpec())
    storage.require_exists(spark, path, "settings file")
    return Settings.from_toml(storage.read_text(spark, path))
