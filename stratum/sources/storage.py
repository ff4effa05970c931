"""Warehouse table storage on shared storage (a local folder, HDFS or an object store).

Parquet files cannot be updated in place, so every change to a table writes a
new version folder ``<table>/v<NNNNNN>`` and readers take the newest version
whose write committed (Spark's ``_SUCCESS`` marker).  A failed or interrupted
write therefore never replaces the previous contents, and a table can be
rewritten from a plan that reads its own previous version.  One writer per
table is assumed.

Appends add files under ``<table>/append-after-v<NNNNNN>`` (the version they
extend) and never rewrite earlier rows, so reruns add the rows again, as an
append-only load should; a later full refresh supersedes them.  Streams write
beside them, to ``<table>/stream-after-v<NNNNNN>``, where Spark's file sink keeps
its own commit log.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WAREHOUSE_CONF = "stratum.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or stratum.warehouse.dir) "
            "to a folder every executor can reach."
        )
    return d.rstrip("/")


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p, jvm


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, p, _ = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def _matches(spark: SparkSession, pattern: str) -> bool:
    fs, p, _ = _jvm_fs(spark, pattern)
    return bool(fs.globStatus(p))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    return _exists(spark, path)


@dataclass(frozen=True)
class Warehouse:
    """A warehouse root holding one folder per layer (``bronze``, ``silver``, ``gold``, ...)."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Warehouse":
        return cls(spark, root.rstrip("/"))

    @classmethod
    def for_session(cls, spark: SparkSession, name: str | None = None) -> "Warehouse":
        """A new warehouse under ``stratum.warehouse.dir``, else under the shared folder."""
        base = spark.conf.get(WAREHOUSE_CONF, None) or f"{shared_dir(spark)}/warehouse"
        run = name or f"run-{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{base.rstrip('/')}/{run}")

    # -- paths -----------------------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _versions(self, layer: str, table: str) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path(layer, table)):
            if name.startswith("v") and name[1:].isdigit():
                out.append(int(name[1:]))
        return sorted(out)

    def current_version(self, layer: str, table: str) -> int | None:
        for v in reversed(self._versions(layer, table)):
            if _exists(self.spark, f"{self.path(layer, table)}/v{v:06d}/_SUCCESS"):
                return v
        return None

    def exists(self, layer: str, table: str) -> bool:
        v = self.current_version(layer, table)
        return v is not None or bool(self._additions(layer, table, None))

    def _append_path(self, layer: str, table: str, version: int | None) -> str:
        return f"{self.path(layer, table)}/append-after-v{(version or 0):06d}"

    def stream_path(self, layer: str, table: str) -> str:
        """Where a stream adds rows to the table's current version."""
        v = self.current_version(layer, table)
        return f"{self.path(layer, table)}/stream-after-v{(v or 0):06d}"

    def _additions(self, layer: str, table: str, version: int | None) -> list[str]:
        """Folders with committed rows that extend a version."""
        appended = self._append_path(layer, table, version)
        streamed = f"{self.path(layer, table)}/stream-after-v{(version or 0):06d}"
        marks = {appended: "_SUCCESS", streamed: "_spark_metadata/[0-9]*"}
        return [folder for folder, mark in marks.items() if _matches(self.spark, f"{folder}/{mark}")]

    # -- writes ----------------------------------------------------------------
    def full_refresh(
        self, df: DataFrame, layer: str, table: str, schema: StructType | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's rows with ``df`` (a new committed version) and return the stored table.

        With ``schema``, columns are selected by name and cast to the declared
        types (``try_cast``: a value that does not fit becomes NULL).
        """
        if schema is not None:
            df = df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
        versions = self._versions(layer, table)
        nxt = (versions[-1] + 1) if versions else 1
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{self.path(layer, table)}/v{nxt:06d}")
        return self.read(layer, table)

    def append_rows(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Add ``df``'s rows without touching earlier ones; a rerun adds them again."""
        v = self.current_version(layer, table)
        df.write.mode("append").parquet(self._append_path(layer, table, v))
        return self.read(layer, table)

    # -- reads -----------------------------------------------------------------
    def read(self, layer: str, table: str, version: int | None = None) -> DataFrame:
        """The table as it is, or as it was in an earlier version."""
        v = self.current_version(layer, table) if version is None else version
        parts = []
        if v is not None:
            parts.append(self.spark.read.parquet(f"{self.path(layer, table)}/v{v:06d}"))
        parts += [self.spark.read.parquet(folder) for folder in self._additions(layer, table, v)]
        if not parts:
            raise FileNotFoundError(f"table {layer}.{table} has no committed data under {self.root}")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


# -- in-place style changes, each written as a new version ------------------------------
def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a named relation that later queries read with ``spark.table(name)``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def logged_load(
    wh: Warehouse, df: DataFrame, layer: str, table: str, log_rows: list, schema: StructType | None = None
) -> int | None:
    """Full-refresh ``table`` with ``df`` (under ``schema``, if given), counting rows while writing, and record the outcome.

    Appends ``(table, time, 'SUCCESS' | 'FAILED', message)`` to ``log_rows`` and
    returns the row count (None when the load failed; the error is re-raised).
    """
    import datetime as dt

    obs = Observation(f"load_{layer}_{table}_{uuid.uuid4().hex[:8]}")
    try:
        wh.full_refresh(df.observe(obs, F.count(F.lit(1)).alias("n")), layer, table, schema)
        n = int(obs.get["n"])
        log_rows.append((table, dt.datetime.now().replace(microsecond=0), "SUCCESS", f"{n} rows loaded"))
        return n
    except Exception as exc:
        log_rows.append((table, dt.datetime.now().replace(microsecond=0), "FAILED", str(exc)))
        raise


def rewrite(wh: Warehouse, layer: str, table: str, transform) -> DataFrame:
    """Replace a table by ``transform(current rows)``; the old version stays until the new commits."""
    return wh.full_refresh(transform(wh.read(layer, table)), layer, table)


def delete_where(wh: Warehouse, layer: str, table: str, cond) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return rewrite(wh, layer, table, lambda df: df.where(~F.coalesce(cond, F.lit(False))))


def update_where(wh: Warehouse, layer: str, table: str, assignments) -> DataFrame:
    """Apply ``[(column, value, cond), ...]`` in order, each to the rows its ``cond`` selects."""
    def apply(df: DataFrame) -> DataFrame:
        for col, value, cond in assignments:
            df = df.withColumn(col, F.when(F.coalesce(cond, F.lit(False)), value).otherwise(F.col(col)))
        return df

    return rewrite(wh, layer, table, apply)


def retype_columns(wh: Warehouse, layer: str, table: str, types) -> DataFrame:
    """Change declared column types: ``{column: (spark_type, max_chars or None)}``.

    Text longer than ``max_chars`` keeps its first ``max_chars`` characters (a
    lenient load: no row is rejected); the declared type is kept in the column
    metadata as ``declared_type``.
    """
    def apply(df: DataFrame) -> DataFrame:
        cols = []
        for name in df.columns:
            if name not in types:
                cols.append(F.col(name))
                continue
            spark_type, max_chars = types[name]
            c = F.col(name)
            if max_chars is not None:
                c = F.substring(c, 1, max_chars)
                declared = f"varchar({max_chars})"
            else:
                declared = spark_type
            cols.append(c.try_cast(spark_type).alias(name, metadata={"declared_type": declared}))
        return df.select(*cols)

    return rewrite(wh, layer, table, apply)
