"""End-to-end tests that run the jobs on files through the CLI."""

import csv
import json
import logging
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from platewatch.cli import main
from platewatch.jobs import stages
from platewatch.jobs.publish import DASHBOARD_TABLES
from platewatch.plans import dashboard_sql, ingestion_sql
from platewatch.plans.inputs import EXPORT_DATE
from platewatch.sources.csv_files import write_csv
from platewatch.sources.tables import table_path
from tests.support import assert_same_rows, run_sql

SMALL_GRIDS = {
    "logistic_regression": {"c": [0.1, 1.0]},
    "random_forest": {"trees": [5], "depth": [3, 4]},
    "boosted_trees": {"rounds": [3], "depth": [2, 3]},
}


@pytest.fixture
def run(spark, caplog):
    caplog.set_level(logging.INFO, "platewatch")

    def run_command(*args) -> None:
        assert main([str(arg) for arg in args]) == 0

    return run_command


def test_csv_ingestion_is_idempotent_and_logs_stats_and_warnings(
    spark, run, tmp_path, caplog
):
    # Synthetic CSV export.
    (tmp_path / "export.csv").write_text(
        "CAMIS,BORO,INSPECTION DATE,SCORE\n1,Bronx,1/2/2024,20\n1,Bronx,1/2/2024,20\n"
        "1,Bronx,1/3/2024,5\n2,Bronx,1/4/2024,5\n"
    )
    for _ in range(2):
        run(
            "ingest-csv",
            tmp_path / "export.csv",
            tmp_path / "cleaned",
            "--as-of",
            "2024-01-03",
        )
        assert pq.read_table(tmp_path / "cleaned")["camis"].to_pylist() == [1, 1]
    for message in (
        "Rule duplicate removed 1 rows",
        "Rule future_date removed 1 rows",
        "Kept 2 of 4 rows (50.0%)",
        "Check row_count failed",
        "unique_restaurants=1",
        "boro BRONX: 2 rows",
    ):
        assert message in caplog.text

    run("fit-features", tmp_path / "cleaned", tmp_path / "fit", "--test-year", 2025)
    run(
        "features",
        tmp_path / "cleaned",
        tmp_path / "featured",
        "--fit",
        tmp_path / "fit",
    )
    assert sorted(pq.read_table(tmp_path / "featured")["prev_score"].to_pylist()) == [
        0,
        20,
    ]


def test_json_lines_ingestion_logs_skipped_payload_count(run, tmp_path, caplog):
    record = json.dumps(
        {"camis": "7", "boro": "Queens", "inspection_date": "2024-03-05T00:00:00"}
    )
    # The second line is intentionally truncated.
    (tmp_path / "pull.json").write_text(f"{record}\n{record[:20]}\n{record}\n")
    run("ingest-json", tmp_path / "pull.json", tmp_path / "cleaned")
    assert pq.read_table(tmp_path / "cleaned")["camis"].to_pylist() == [7]
    assert "Skipped 1 payloads" in caplog.text and "Kept 1 of 2 rows" in caplog.text


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("ingest-csv", "No CSV export found"),
        ("features", "No cleaned table found"),
        ("train", "No feature table (build it first) found"),
        ("merge", "No updates found"),
    ],
)
def test_missing_input_exits_with_error_message(
    spark, tmp_path, capsys, command, message
):
    assert main([command, str(tmp_path / "absent"), str(tmp_path / "output")]) == 1
    assert message in capsys.readouterr().err
    assert not (tmp_path / "output").exists()


def test_rejects_identical_input_and_output_paths(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["features", str(tmp_path), f"{tmp_path}/"])
    assert "records and output must be different paths" in capsys.readouterr().err


def test_runs_query_by_name(run, tiny_dir, tmp_path):
    run("query", tiny_dir, "riskiest_cuisines", "--output", tmp_path)
    assert_same_rows(
        pq.read_table(tmp_path), run_sql(tiny_dir, dashboard_sql.RISKIEST_CUISINES)
    )


def test_overwriting_source_csv_invalidates_stage(spark, run, tmp_path):
    export_path = tmp_path / "exports" / "export.csv"
    export_path.parent.mkdir()
    export_path.write_text("CAMIS,BORO,INSPECTION DATE\n1,Bronx,1/2/2024\n")
    run("run-stages", export_path.parent, tmp_path, "--csv", "--stage", "cleaned")
    assert len(pq.read_table(tmp_path / "cleaned")) == 1
    assert not (tmp_path / "featured").exists()

    pipeline = stages.StagedPipeline(
        spark, str(tmp_path / "exports"), str(tmp_path), is_csv=True
    )
    assert pipeline.is_done("cleaned") and replace(
        pipeline, as_of=pipeline.day
    ).is_done("cleaned")
    assert not replace(pipeline, as_of=EXPORT_DATE).is_done("cleaned")
    export_path.write_text("CAMIS,BORO,INSPECTION DATE\n2,Bronx,1/2/2024\n")
    assert not pipeline.is_done("cleaned")


def test_looks_up_records_by_name_id_or_slice(run, invented_dir, tmp_path):
    def run_lookup(command, *args):
        records_path = table_path(invented_dir, "inspections")
        run(command, records_path, *args, "--output", tmp_path / command)
        return pq.read_table(tmp_path / command).to_pandas()

    assert run_lookup("search", "diner 159").camis.tolist() == [40_000_159]
    assert run_lookup("lookup", 40_000_007).dba.tolist() == ["INVENTED DINER 7"]
    rows = run_lookup("show-slice", "--boro", "BRONX", "--year", 2024)
    assert {(row.boro, row.inspection_date.year) for row in rows.itertuples()} == {
        ("BRONX", 2024)
    }


def test_sample_is_written_as_csv_and_logged(spark, run, tiny_dir, tmp_path, caplog):
    run(
        "sample", table_path(tiny_dir, "inspections"), tmp_path / "sample", "--size", 77
    )
    written_ids = []
    for file in (tmp_path / "sample").glob("*.csv"):
        with open(file, newline="") as lines:
            written_ids += [row["row_id"] for row in csv.DictReader(lines)]
    assert len(set(written_ids)) == 77 and "Sample: 77 rows of" in caplog.text


def test_published_tables_match_query_results(run, tiny_dir, tmp_path):
    stale_dir = tmp_path / "monthly_trend"
    stale_dir.mkdir()
    (stale_dir / "part-of-a-stopped-run.parquet").write_text("made-up debris")
    run("dashboard", table_path(tiny_dir, "inspections"), tmp_path)
    for table in DASHBOARD_TABLES:
        actual = pq.read_table(tmp_path / table.name)
        if table.name == "risk_map_sample":
            assert len(actual) == 1000
        else:
            assert_same_rows(
                actual, run_sql(tiny_dir, getattr(dashboard_sql, table.name.upper()))
            )


def test_explore_writes_profiling_tables(spark, run, tiny_dir, tmp_path, caplog):
    raw_df = spark.read.parquet(table_path(tiny_dir, "export_rows"))
    write_csv(raw_df.drop("row_id"), str(tmp_path / "export"))
    run("explore", tmp_path / "export", tmp_path / "report")
    profile = pq.read_table(tmp_path / "report" / "missing_profile")
    assert_same_rows(profile, run_sql(tiny_dir, ingestion_sql.MISSING_PROFILE))
    assert len(pq.read_table(tmp_path / "report" / "score_histogram")) == 50
    assert f"total_rows={raw_df.count()}, total_columns=27" in caplog.text


def _check_reports(report_dir: Path) -> None:
    for model in pq.read_table(report_dir / "comparison").to_pylist():
        correct = model["true_positives"] + model["true_negatives"]
        assert (
            correct + model["false_positives"] + model["false_negatives"]
            == model["test_rows"]
        )
        assert model["accuracy"] == correct / model["test_rows"]
        assert (
            model["balanced_rows"] > model["train_rows"]
            and model["balanced_rows"] % 2 == 0
        )
    assert len(pq.read_table(report_dir / "confusion_matrix")) == 4
    assert len(pq.read_table(report_dir / "top_features")) == 20
    assert len(pq.read_table(report_dir / "classification_reports")) == 3 * 5
    assert len(pq.read_table(report_dir / "tuning")) == 2 * (5 + 3 + 3)
    assert len(pq.read_table(report_dir / "roc_curves")["model_name"].unique()) == 3
