"""Resumable, staged pipeline from the raw export to trained models."""

import json
import logging
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from platewatch.jobs.incremental import read_records
from platewatch.jobs.ingest import ingest_rows
from platewatch.jobs.modelling import (
    TrainingOptions,
    report_folder,
    train_models,
    write_feature_table,
)
from platewatch.sources.csv_files import read_export
from platewatch.sources.paths import (
    MissingInputError,
    StoragePath,
    compute_files_digest,
)
from platewatch.sources.tables import read_stage

log = logging.getLogger(__name__)

STAGES = ("cleaned", "featured", "models")


@dataclass(frozen=True)
class StagedPipeline:
    """Cleans the raw export at `source`, builds features and trains models, writing to `folder`.

    Each stage reads the previous stage's output. On success it writes a completion marker under
    `receipts/` with its settings and the upstream run ID. A stage without a matching marker is
    treated as incomplete, so partial or stale output is never used.
    """

    spark: SparkSession
    source: str
    folder: str
    as_of: date | None = None
    options: TrainingOptions = TrainingOptions()
    is_csv: bool = False

    @cached_property
    def day(self) -> date:
        """The as-of date. Defaults to today, in which case a run on a later day redoes cleaning."""
        return self.as_of or date.today()

    def run_all(self) -> DataFrame:
        """Run all incomplete stages and return the row counts and model metrics."""
        for stage in STAGES:
            if self.is_done(stage):
                log.info("Stage %s is already done", stage)
            else:
                self.run(stage)
        return self.summary()

    def run(self, stage: str) -> None:
        """Run one stage, even if it is already complete. This invalidates downstream stages."""
        upstream = _previous_stage(stage)
        if upstream and not self.is_done(upstream):
            raise MissingInputError(
                f"Stage {stage} needs stage {upstream}, which is not done"
            )
        marker = {"run": uuid4().hex, "inputs": self._inputs(stage)}
        self._receipt_path(stage).write_text("")
        if stage == "cleaned":
            ingest_rows(self._raw(), self._output(stage), self.day)
        elif stage == "featured":
            write_feature_table(
                read_records(self.spark, self._output(upstream)), self._output(stage)
            )
        else:
            train_models(
                self.spark, self._output(upstream), self._output(stage), self.options
            )
        self._receipt_path(stage).write_text(json.dumps(marker))

    def is_done(self, stage: str) -> bool:
        upstream = _previous_stage(stage)
        is_current = self._receipt(stage).get("inputs") == self._inputs(stage)
        return is_current and (upstream is None or self.is_done(upstream))

    def summary(self) -> DataFrame:
        """Return one row per model with its metrics and each stage's row count."""
        report_dir = report_folder(self._output("models"), self.options.version)
        return read_stage(
            self.spark, f"{report_dir}/comparison", "model comparison"
        ).selectExpr(
            "model_name",
            f"{self._raw().count()}L AS raw_rows",
            f"{read_stage(self.spark, self._output('cleaned')).count()}L AS cleaned_rows",
            f"{read_stage(self.spark, self._output('featured')).count()}L AS featured_rows",
            "train_rows",
            "test_rows",
            "test_failed",
            "accuracy",
            "roc_auc",
        )

    def _raw(self) -> DataFrame:
        if self.is_csv:
            return read_export(self.spark, self.source)
        return read_stage(self.spark, self.source, "raw export")

    def _output(self, stage: str) -> str:
        return f"{self.folder}/{stage}"

    def _inputs(self, stage: str) -> str:
        """Serialize everything the stage's output depends on as JSON."""
        if stage == "cleaned":
            return json.dumps(
                [
                    self.source,
                    compute_files_digest(self.spark, self.source),
                    str(self.day),
                ]
            )
        settings = asdict(self.options) if stage == "models" else None
        return json.dumps([self._receipt(_previous_stage(stage)).get("run"), settings])

    def _receipt_path(self, stage: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/receipts/{stage}.json")

    def _receipt(self, stage: str) -> dict[str, str]:
        path = self._receipt_path(stage)
        try:
            return json.loads(path.read_text()) if path.exists() else {}
        except json.JSONDecodeError:
            return {}


def _previous_stage(stage: str) -> str | None:
    if stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}; choose one of {', '.join(STAGES)}")
    return (None, *STAGES)[STAGES.index(stage)]
