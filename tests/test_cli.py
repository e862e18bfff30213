"""End-to-end tests of the CLI jobs, from topic ingestion to the drift report."""

import ast

import pytest

from churnlake.cli import JOBS, main
from churnlake.ml.config import get_preset_path
from churnlake.sources.files import table_location
from churnlake.streaming.drift import DailyDriftMonitor
from tests.helpers import data_dir


@pytest.fixture
def run(spark, capsys):
    def run_job(job, **options):
        main(
            [
                job,
                *(
                    arg
                    for name, value in options.items()
                    for arg in (f"--{name.replace('_', '-')}", str(value))
                ),
            ]
        )
        return capsys.readouterr().out

    return run_job


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert (
        exc_info.value.code == 0
        and f"usage: churnlake {job}" in capsys.readouterr().out
    )


def test_end_to_end_pipeline_from_ingestion_to_drift_report(spark, run, tmp_path):
    def get_input_path(name):
        return table_location(data_dir("sf0.001"), name)

    lake_dir = tmp_path / "lake"
    store_dir = tmp_path / "store"
    models_dir = tmp_path / "models"
    gold_path = tmp_path / "gold.parquet"
    log_path = tmp_path / "log.parquet"
    source_options = {
        "topic": get_input_path("topic_messages"),
        "history": get_input_path("customer_events"),
        "progress": tmp_path / "progress",
    }
    assert "inserted" in run(
        "daily-refresh",
        **source_options,
        lake=lake_dir,
        store=store_dir,
        run_time="2025-04-01",
        export=gold_path,
    )
    assert str(spark.read.parquet(str(gold_path)).count()) in run(
        "sql", lake=lake_dir, text="SELECT count(*) FROM gold"
    )
    run("sql", lake=lake_dir, text="SELECT * FROM gold", target=tmp_path / "all")
    assert (
        spark.read.parquet(str(tmp_path / "all")).count()
        == spark.read.parquet(str(gold_path)).count()
        > 50
    )

    assert "train" in run("split", source=gold_path, target=tmp_path)
    train_path = tmp_path / "train.parquet"
    test_path = tmp_path / "test.parquet"
    train_result = ast.literal_eval(
        run(
            "train",
            models=models_dir,
            config=get_preset_path("logistic_regression"),
            source=train_path,
        )
    )
    assert (
        run(
            "register",
            models=models_dir,
            name="churn",
            run_id=train_result["run_id"],
            alias="staging",
        )
        == "1\n"
    )
    assert "f1_score" in run(
        "evaluate", models=models_dir, model="churn@staging", source=test_path
    )
    assert "eligible" in run("promote", models=models_dir)
    assert "[champion]" in run("list-models", models=models_dir, name="churn")

    scoring_options = {
        "source": get_input_path("scoring_requests"),
        "target": tmp_path / "answers",
        "log": log_path,
    }
    run(
        "score-requests",
        kind="ids",
        models=models_dir,
        store=store_dir,
        **scoring_options,
    )
    drift_output = run(
        "drift",
        baseline=get_input_path("drift_baseline"),
        current=log_path,
        target=tmp_path / "drift",
        as_of="2025-04-05",
    )
    assert "drift_status" in drift_output
    daily_drift_dir = tmp_path / "daily-drift"
    run(
        "track-drift",
        baseline=get_input_path("drift_baseline"),
        source=log_path,
        target=daily_drift_dir,
        progress=daily_drift_dir / "progress",
    )
    assert (
        DailyDriftMonitor(
            spark.read.parquet(get_input_path("drift_baseline")), str(daily_drift_dir)
        )
        .scores()
        .count()
        >= 4
    )
