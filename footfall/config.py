"""Deployment configuration, read from a TOML file so that credentials stay out of code and command lines."""

import tomllib
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.setup import RESULT_TABLES
from footfall.operators.lateness import WATERMARK_DELAY
from footfall.schemas import MESSAGES
from footfall.sinks.console import ConsoleStore
from footfall.sinks.jdbc import JdbcStore
from footfall.sinks.parquet import ParquetStore
from footfall.sinks.table import Store
from footfall.sources.tables import read_parquet_stream
from footfall.sources.topic import read_kafka_messages
from footfall.streaming.app import TopicApp, build_monitoring_app, build_dry_run_app
from footfall.streaming.ingest import IngestJob, BadMessagePolicy


class DeploymentConfig:
    """The source, stores and jobs defined by a settings file. See the README for the file format."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        self._source = settings.get("source", {})
        self._monitor = settings.get("monitor", {})
        self.workspace = ParquetStore(spark, settings["workspace"])
        self.reports = ParquetStore(
            spark, settings.get("reports", self.workspace.part("reports").path)
        )
        self.ingest = IngestJob(self.workspace.part("ingest"))
        self.results = self._store(settings["results"])
        self.every = self._duration("every_seconds", timedelta(seconds=10))

    def app(self) -> TopicApp:
        return build_monitoring_app(
            self._messages(),
            self.results,
            self.workspace,
            forget_after=self._duration("forget_after_seconds", None),
            log_alerts=self._monitor.get("log_alerts", True),
            **self._reading(),
        )

    def trial(self, output_stream: TextIO) -> TopicApp:
        """Build a console dry run on the same source. It starts with empty state and leaves results and checkpoints untouched."""
        workspace = ParquetStore.scratch(self._spark, "trial")
        return build_dry_run_app(
            self._messages(),
            ConsoleStore(workspace, output_stream),
            workspace,
            **self._reading(),
        )

    def events(self) -> DataFrame:
        """Read the event archive written by the application."""
        return self.ingest.archive.read()

    def create_views(self) -> None:
        """Register the current contents of the result tables, `visitor_events` and `quarantine` as temp views."""
        for table in (
            self.ingest.archive,
            self.ingest.quarantine,
            *map(self.results.table, RESULT_TABLES),
        ):
            table.read().createOrReplaceTempView(table.layout.name)

    def _store(self, store_config: dict) -> Store:
        if "jdbc_url" in store_config:
            return JdbcStore(
                self._spark, store_config["jdbc_url"], store_config.get("options")
            )
        return ParquetStore(self._spark, store_config["path"])

    def _reading(self) -> dict:
        return {
            "start": self._start(),
            "on_bad_message": self._monitor.get(
                "on_bad_message", BadMessagePolicy.QUARANTINE
            ),
            "lateness": self._duration("lateness_seconds", WATERMARK_DELAY),
        }

    def _messages(self) -> DataFrame:
        if "kafka" in self._source:
            return read_kafka_messages(
                self._spark, self._source["kafka"], self._start()
            )
        return read_parquet_stream(
            self._spark,
            self._source["landed"],
            MESSAGES,
            self._source.get("files_per_batch"),
        )

    def _start(self) -> datetime | None:
        start = self._source.get("start", "earliest")
        if start == "earliest":
            return None
        start_time = (
            datetime.now(UTC)
            if start == "latest"
            else datetime.fromisoformat(str(start))
        )
        return (
            start_time.astimezone(UTC).replace(tzinfo=None)
            if start_time.tzinfo
            else start_time
        )

    def _duration(self, key: str, default: timedelta | None) -> timedelta | None:
        return (
            timedelta(seconds=self._monitor[key]) if key in self._monitor else default
        )
