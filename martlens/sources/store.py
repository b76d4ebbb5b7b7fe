"""A folder of named tables with atomic, versioned replacement.

Writing a table never touches what readers currently see. Each write goes to
a fresh version folder; only when Spark has committed every file is a one-line
record appended to the store's commit log, and readers resolve a name through
that log. So:

* no reader sees a half-written table;
* a job stopped part-way leaves at most an unreferenced version folder, which
  no reader ever opens, and a rerun simply writes a new version;
* replacing a table is a new version, so a rerun never appends by accident,
  and nothing the caller points at is deleted.

A record can also *append* a version to a table's file list (used when new
batches of raw rows arrive) and carry a ``run_key`` so a repeated stage with
the same inputs can be recognised and skipped.

The root should be a shared folder every executor can reach, such as the
cluster's ``spark.checkpoint.dir``; ``store_root`` derives one from it.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("paths", T.ArrayType(T.StringType())),
        T.StructField("format", T.StringType()),
        T.StructField("partition_by", T.ArrayType(T.StringType())),
        T.StructField("run_key", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


NAMESPACE_CONF = "spark.martlens.namespace"


def store_root(spark: SparkSession, name: str = "martlens") -> str:
    """A store folder under the session's shared checkpoint folder, optionally
    inside the namespace set in ``spark.martlens.namespace`` (to keep, say,
    test and production stores apart).

    Raises when the session names no checkpoint folder: on a cluster every
    executor must be able to reach the store, so a machine-local default would
    be wrong."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a shared folder, or pass a store root")
    namespace = spark.conf.get(NAMESPACE_CONF, "") or ""
    parts = [base.rstrip("/"), namespace.strip("/"), name]
    return "/".join(p for p in parts if p)


@dataclass(frozen=True)
class Version:
    table: str
    version: str
    paths: tuple[str, ...]
    format: str
    partition_by: tuple[str, ...]
    run_key: str | None


class TableStore:
    """Named tables under ``root``, replaced atomically through a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: list[Version] | None = None
        self._lock = threading.Lock()

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _log(self) -> DataFrame:
        path, fs = self._fs_path(self._log_path)
        if not fs.exists(path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).json(self._log_path)

    def _versions(self) -> list[Version]:
        """Every committed version, read from the log once per store object (the
        log is small metadata: one row per write) and extended by our own commits."""
        if self._entries is None:
            path, fs = self._fs_path(self._log_path)
            rows = self._log().collect() if fs.exists(path) else []
            self._entries = [
                Version(
                    r["table"], r["version"], tuple(r["paths"]), r["format"],
                    tuple(r["partition_by"] or ()), r["run_key"],
                )
                for r in rows
            ]
        return self._entries

    def refresh(self) -> None:
        """Forget the cached log, to see versions other writers committed since."""
        self._entries = None

    def current(self, table: str) -> Version | None:
        """The latest committed version of ``table``, or None."""
        mine = [v for v in self._versions() if v.table == table]
        return max(mine, key=lambda v: v.version) if mine else None

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def has_run(self, table: str, run_key: str) -> bool:
        """Whether some committed version of ``table`` was written under ``run_key``."""
        return any(v.table == table and v.run_key == run_key for v in self._versions())

    def is_current(self, table: str, run_key: str) -> bool:
        """Whether the current version of ``table`` was written under ``run_key``."""
        now = self.current(table)
        return now is not None and now.run_key == run_key

    def superseded(self) -> list[Version]:
        """Committed versions that a later write has replaced and whose folders no current
        table uses. Nothing is deleted."""
        now = [self.current(t) for t in self.tables()]
        used = {p for v in now for p in v.paths}
        return [v for v in self._versions() if v not in now and not used & set(v.paths)]

    def superseded_versions(self) -> DataFrame:
        """One row per version that a later write of its table has replaced: ``table_name``, ``version``
        (from 1 in writing order), ``row_count``, and ``size_bytes``, the space its files take.

        An appended version shares files with those before it; each counts them in full. Nothing is deleted."""
        found = []
        for table in self.tables():
            *old, _ = self.versions(table)
            for number, v in enumerate(old, 1):
                csv = {**CSV_WRITE_OPTIONS, "multiLine": "true"} if v.format == "csv" else None
                rows = self.read_version(v, options=csv).count() if v.paths else 0
                folders = [self._fs_path(p) for p in v.paths]
                found.append((table, number, rows, sum(fs.getContentSummary(p).getLength() for p, fs in folders)))
        return self.spark.createDataFrame(found, "table_name string, version bigint, row_count bigint, size_bytes bigint")

    def versions(self, table: str) -> list[Version]:
        """Every committed version of ``table`` in writing order, replaced ones included."""
        return sorted((v for v in self._versions() if v.table == table), key=lambda v: v.version)

    def version_changes(self, table: str, older: int, newer: int) -> DataFrame:
        """Each row content that two versions of ``table`` (numbered from 1) hold in different numbers, with the
        ``difference``: copies in the newer less copies in the older one. Columns that only one has are null in the other."""
        every = self.versions(table)
        sides = [self.read_version(every[n - 1]).withColumn("difference", F.lit(sign)) for n, sign in ((newer, 1), (older, -1))]
        both = sides[0].unionByName(sides[1], allowMissingColumns=True)
        return (both.groupBy(*(c for c in both.columns if c != "difference"))
                .agg(F.sum("difference").cast("bigint").alias("difference")).filter("difference <> 0"))

    def version_for(self, table: str, run_key: str) -> Version | None:
        """The latest committed version of ``table`` written under ``run_key``."""
        mine = [v for v in self._versions() if v.table == table and v.run_key == run_key]
        return max(mine, key=lambda v: v.version) if mine else None

    def tables(self) -> list[str]:
        return sorted({v.table for v in self._versions()})

    def _commit(self, v: Version) -> None:
        """Publish ``v`` with one small JSON file in the log folder.

        The record is written under a hidden name and renamed into place, so a
        reader sees either the whole record or none of it."""
        known = self._versions()  # before publishing, or the log would bring this record too
        record = {
            "table": v.table, "version": v.version, "paths": list(v.paths), "format": v.format,
            "partition_by": list(v.partition_by), "run_key": v.run_key,
            "committed_at": time.strftime("%Y-%m-%dT%H:%M:%S", time.gmtime()),
        }
        final, fs = self._fs_path(f"{self._log_path}/{v.table}-{v.version}.json")
        staged, _ = self._fs_path(f"{self._log_path}/_{v.table}-{v.version}.json.tmp")
        out = fs.create(staged, False)
        try:
            out.write(bytearray(json.dumps(record).encode("utf-8") + b"\n"))
        finally:
            out.close()
        if not fs.rename(staged, final):
            raise OSError(f"could not publish commit record {final}")
        with self._lock:
            known.append(v)

    def _partition_dirs(self, path: str, column: str) -> tuple[str, ...]:
        """The ``column=value`` folders directly under ``path``."""
        root, fs = self._fs_path(path)
        if not fs.exists(root):
            return ()
        prefix = f"{column}="
        return tuple(
            sorted(
                f"{path}/{st.getPath().getName()}"
                for st in fs.listStatus(root)
                if st.isDirectory() and st.getPath().getName().startswith(prefix)
            )
        )

    def write(
        self,
        table: str,
        df: DataFrame,
        *,
        fmt: str = "parquet",
        partition_by: tuple[str, ...] = (),
        options: dict[str, str] | None = None,
        append: bool = False,
        replace_partitions: bool = False,
        run_key: str | None = None,
    ) -> Version:
        """Write ``df`` as a new version of ``table`` and commit it.

        With ``append`` the new files join the current version's file list
        (same format and partitioning required); otherwise they replace it.
        With ``replace_partitions`` (one partition column) only the partitions
        present in ``df`` are replaced; every other partition of the current
        version is carried over by reference, without copying."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{table}/{version}"
        writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        paths: tuple[str, ...] = (path,)
        if len(partition_by) == 1:
            # A partitioned table is recorded partition by partition.
            paths = self._partition_dirs(path, partition_by[0])
        if append:
            prior = self.current(table)
            if prior is not None:
                paths = prior.paths + paths
        elif replace_partitions:
            if len(partition_by) != 1:
                raise ValueError("replace_partitions needs exactly one partition column")
            prior = self.current(table)
            if prior is not None:
                fresh = {p.rsplit("/", 1)[1] for p in paths}
                paths = tuple(sorted(
                    [p for p in prior.paths if p.rsplit("/", 1)[1] not in fresh] + list(paths),
                    key=lambda p: p.rsplit("/", 1)[1],
                ))
        v = Version(table, version, paths, fmt, tuple(partition_by), run_key)
        self._commit(v)
        return v

    def read(self, table: str, schema: T.StructType | None = None,
             options: dict[str, str] | None = None) -> DataFrame:
        """The current version of ``table``; raises KeyError when none is committed."""
        v = self.current(table)
        if v is None:
            raise KeyError(f"no table {table!r} in store {self.root}")
        return self.read_version(v, schema, options)

    def read_version(self, v: Version, schema: T.StructType | None = None,
                     options: dict[str, str] | None = None) -> DataFrame:
        reader = self.spark.read.format(v.format).options(**(options or {}))
        if schema is not None:
            reader = reader.schema(schema)
        if not v.paths:
            if schema is None:
                raise ValueError(f"table {v.table!r} is empty; give its schema to read it")
            return self.spark.createDataFrame([], schema)
        if not v.partition_by:
            # One relation over every file keeps per-file metadata (path, row position).
            return reader.load(list(v.paths)) if len(v.paths) > 1 else reader.load(v.paths[0])
        # Partition folders, possibly from several versions: one relation per
        # version folder, each discovering its partition column from the names.
        by_base: dict[str, list[str]] = {}
        for p in v.paths:
            base = p.rsplit("/", 1)[0] if "=" in p.rsplit("/", 1)[1] else p
            by_base.setdefault(base, []).append(p)
        frames = [reader.option("basePath", base).load(ps) for base, ps in sorted(by_base.items())]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
