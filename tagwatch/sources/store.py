"""Stored tables of the jobs: append-only history, atomically published snapshots.

Plain Parquet has no transactions, so two simple rules give readers a
consistent view:

* ``AppendTable``: a read-only base table (for example the history a job was
  given) plus an append folder. Each append is a folder of its own, read only once
  Spark's success marker is in it, so half a write is never seen.
* ``SnapshotTable``: every refresh writes a new version folder. Spark writes a
  ``_SUCCESS`` marker only after the whole job has committed, and readers pick
  the newest version that has one, so a reader never sees a half-written
  snapshot. A table may remove versions it published itself earlier in the
  same run (``retire_own``); any other version is kept, and retention of
  those is left to the operator.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


class AppendTable:
    """A read-only base table plus appended rows in ``append_path``."""

    def __init__(self, spark: SparkSession, schema: StructType, append_path: str,
                 base: DataFrame | None = None, partition_by: tuple[str, ...] = (),
                 stored: StructType | None = None):
        self.spark = spark
        self.schema = schema
        # Appended rows may carry more columns than the table shows.
        self.stored = stored or schema
        self.append_path = append_path
        self.base = base
        self.partition_by = partition_by

    def loads(self) -> list[str]:
        """Names of the complete appends, oldest first."""
        return [d for d in list_dirs(self.spark, self.append_path)
                if d.startswith("load=") and path_exists(self.spark, f"{self.append_path}/{d}/_SUCCESS")]

    def appended(self, loads: list[str] | None = None) -> DataFrame | None:
        """Rows of the given appends (default: all complete ones), or None without any."""
        loads = self.loads() if loads is None else loads
        if not loads:
            return None
        return (self.spark.read.schema(self.stored).option("basePath", self.append_path)
                .parquet(*[f"{self.append_path}/{d}" for d in loads]))

    def read(self) -> DataFrame:
        cols = [f.name for f in self.schema.fields]
        parts = []
        if self.base is not None:
            parts.append(self.base.select(*cols))
        extra = self.appended()
        if extra is not None:
            parts.append(extra.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, df: DataFrame) -> str:
        """Write ``df`` as one append and return its name."""
        name = f"load={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        w = df.write.mode("errorifexists")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(f"{self.append_path}/{name}")
        return name


class SnapshotTable:
    """A table replaced in full on each refresh, published atomically as a new version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._published: list[str] = []

    def versions(self) -> list[str]:
        done = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v=") and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                done.append(name)
        return done

    def current_path(self) -> str | None:
        v = self.versions()
        return f"{self.path}/{v[-1]}" if v else None

    def publish(self, df: DataFrame, partition_by: tuple[str, ...] = (), version: str | None = None) -> str:
        """Write ``df`` as the newest version and return its folder.

        ``version`` names the version explicitly (it must sort after older
        ones); by default it is the current time in milliseconds.
        """
        name = version or f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        version = f"{self.path}/v={name}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(version)
        self._published.append(version)
        return version

    def retire_own(self, keep: int = 2) -> None:
        """Delete versions this object published in this run, except its newest ``keep``.

        Versions written by anyone else or in earlier runs are never touched.
        Keeping more than one lets a reader that opened the previous version finish.
        """
        while len(self._published) > keep:
            fs, p = _fs(self.spark, self._published.pop(0))
            fs.delete(p, True)

    def read(self) -> DataFrame:
        cur = self.current_path()
        if cur is None:
            raise FileNotFoundError(f"no published version under {self.path}")
        return self.spark.read.parquet(cur)
