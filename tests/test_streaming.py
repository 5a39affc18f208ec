"""Tests for merges and streaming jobs with duplicates, late data, interruptions and restarts."""

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from platewatch.models.datasets import Scaler, model_matrix
from platewatch.operators.features import FeatureFit
from platewatch.plans.inputs import records
from platewatch.schema import TABLE_SCHEMAS
from platewatch.sources.tables import read_table
from platewatch.streaming import runner
from platewatch.streaming.jobs import STREAM_JOBS, StreamOptions
from platewatch.streaming.restaurant_risk import RestaurantRiskStore
from tests.support import make_records, make_table, values


class StreamJobHarness:
    """Test harness that restarts a streaming job for each new input file."""

    def __init__(self, spark, base_dir: Path, name: str, **inputs):
        self.spark = spark
        self.job = STREAM_JOBS[name]
        self.folder = base_dir / "landing"
        self.options = StreamOptions(
            str(base_dir / "output"), str(base_dir / "checkpoint"), **inputs
        )
        self.folder.mkdir(parents=True)

    def deliver(self, table: pa.Table):
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        return self.run()

    def run(self):
        schema = TABLE_SCHEMAS[self.job.source]
        return self.job.run(
            runner.read_parquet_stream(self.spark, str(self.folder), schema),
            self.options,
        )

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
        commits_dir = Path(self.options.checkpoint) / "commits"
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in commits_dir.iterdir():
            if file.name.strip(".").split(".")[0] == str(last_batch_id):
                file.unlink()


@pytest.fixture(scope="module")
def fit_folder(spark, tiny_dir, tmp_path_factory) -> str:
    fit_dir = str(tmp_path_factory.mktemp("fit"))
    FeatureFit.learn(records(spark, tiny_dir)).save(fit_dir)
    return fit_dir


def test_replay_runs_multiple_batches_and_logs_skipped_payloads(
    spark, tmp_path, caplog
):
    # Synthetic payloads: the API occasionally responds with a plain-text error.
    payloads = [
        {"payload": text} for text in ("{}", "busy", "busy", "busy", "{}", "{}")
    ]
    make_table(spark, "api_records", payloads).write.parquet(str(tmp_path / "stored"))
    stream_df = runner.replay(
        spark, str(tmp_path / "stored"), TABLE_SCHEMAS["api_records"]
    )
    options = StreamOptions(str(tmp_path / "output"), str(tmp_path / "checkpoint"))
    with caplog.at_level(logging.INFO, "platewatch"):
        STREAM_JOBS["ingest"].run(stream_df, options)
    batch_logs = sorted(message.split(": ", 1)[1] for message in caplog.messages)
    assert batch_logs == [f"2 rows, skipped_payloads={count}" for count in (0, 1, 2)]


def test_running_stream_processes_new_files(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, "trend", every="100 milliseconds")
    pq.write_table(
        make_records(spark, [{}, {"grade": "C"}]).toArrow(), tmp_path / "pull.parquet"
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(harness.run)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                (harness.folder / "pull.parquet").hardlink_to(tmp_path / "pull.parquet")
                # Wait twice: a file listing that started before the file arrived may end the first wait.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert values(future.result(), "row_count", "failed_rows", by="boro") == [(2, 1)]


def test_pre_deduplicate_removes_duplicates_within_partitions(spark):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    assert runner.pre_deduplicate(df, ["key"]).count() == 20_000 + 3


def make_inspections(spark, *outcomes: tuple[int, bool]):
    """Build inspection records for one restaurant from (day in January, failed) tuples."""
    rows = [
        {"row_id": day, "inspection_date": date(2024, 1, day), "score": 20.0 * failed}
        for day, failed in outcomes
    ]
    return make_records(spark, rows)


def test_late_records_extend_or_shorten_current_fail_streak(spark, tmp_path):
    store = RestaurantRiskStore(spark, str(tmp_path), max_changes=1)
    batches = [
        ([(2, False), (10, True), (20, True)], 2),
        ([(1, True), (15, True)], 3),
        ([(12, False)], 2),
        ([(17, False), (25, True)], 2),
    ]
    for batch_id, (outcomes, expected_streak) in enumerate(batches):
        store.absorb(make_inspections(spark, *outcomes), tag=f"batch{batch_id}")
        assert store.read().first().current_fail_streak == expected_streak


def make_updates(spark, *updates: tuple[int, int, int, int | None]):
    """Build inspection updates from (update ID, pull day, row ID, restaurant ID) tuples."""
    rows = [
        {
            "update_id": update_id,
            "pulled_at": datetime(2026, 1, day),
            "row_id": row_id,
            "camis": camis,
        }
        for update_id, day, row_id, camis in updates
    ]
    return make_table(spark, "inspection_updates", rows)


@pytest.mark.parametrize("files", [1, 5, 30])
def test_replay_in_order_is_independent_of_file_count(spark, tmp_path, files):
    spark.range(300).repartition(files).write.parquet(str(tmp_path / "stored"))
    stream_df = runner.replay_in_order(spark, str(tmp_path / "stored"), "id long", "id")
    batches = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(values(batch_df, "id", by="id"))
    )
    runner.run_stream(spark, writer, str(tmp_path / "checkpoint"))
    assert len(batches) == 3 and sum(batches, []) == list(range(300))
