"""What every job needs: the tables of a data folder, the audit settings and a work folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagwatch.config import AuditSettings, DEFAULT_AS_OF, LOOSE_COLLATION
from tagwatch.schema import CHECK_LOG_SCHEMA, EVENT_SCHEMA, LOADED_SCHEMA
from tagwatch.session import new_work_folder
from tagwatch.sources.store import AppendTable
from tagwatch.sources.tables import read_agents, read_check_log, read_events, read_landing


@dataclass
class JobContext:
    spark: SparkSession
    data_dir: str
    settings: AuditSettings
    work: str

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, work: str | None = None,
             collation: str = LOOSE_COLLATION, name: str = "job") -> "JobContext":
        return cls(spark, data_dir, AuditSettings.of(as_of, collation=collation),
                   work or new_work_folder(spark, name))

    def events(self) -> DataFrame:
        return read_events(self.spark, self.data_dir)

    def landing(self) -> DataFrame:
        return read_landing(self.spark, self.data_dir)

    def agents(self) -> DataFrame:
        return read_agents(self.spark, self.data_dir)

    def history(self) -> DataFrame:
        return read_check_log(self.spark, self.data_dir)

    def check_log(self) -> AppendTable:
        """The check log: the folder's history plus runs appended by this work folder."""
        return AppendTable(self.spark, CHECK_LOG_SCHEMA, f"{self.work}/qa_results", base=self.history())

    def event_table(self) -> AppendTable:
        """The event table: the folder's events plus loads appended by this work folder."""
        return AppendTable(self.spark, EVENT_SCHEMA, f"{self.work}/web_events", base=self.events(),
                           partition_by=("event_date",), stored=LOADED_SCHEMA)

    def path(self, name: str) -> str:
        return f"{self.work}/{name}"
