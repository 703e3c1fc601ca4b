"""A folder of Parquet tables whose replacements become visible all at once.

Plain Parquet has no atomic overwrite, and a job cannot overwrite a path it is
reading. Each commit therefore writes new data folders and then one new,
numbered manifest naming the current folder of every table (or of every slice
of a table, such as one run of the rewards). Readers take the highest-numbered
manifest, so they see either the old or the new version of a table, never a
half-written one. Creating a manifest fails if that number already exists,
which keeps two writers from both committing on top of the same version.
Folders of older versions are left in place for the operator's retention.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

MANIFEST_DIR = "_manifests"
# Independent table writes of one commit run as concurrent Spark jobs, at most this many at once.
PARALLEL_WRITES = 4
# Partition column of a sliced write; the key column itself stays in the files.
SLICE_COLUMN = "_slice"
# How Spark names the folder of rows whose partition value is NULL or empty.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Hashes and comments, which fill most of the stored bytes, shrink far more than with Spark's default.
COMPRESSION = "zstd"


class CommitConflictError(RuntimeError):
    """Another writer committed the same manifest version first."""


class _FileSystem:
    """Hadoop file-system access through the JVM, so any cluster store works."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.root = root.rstrip("/")
        self.fs = self._Path(self.root).getFileSystem(conf)

    def path(self, rel: str):
        return self._Path(f"{self.root}/{rel}")

    def exists(self, rel: str) -> bool:
        return self.fs.exists(self.path(rel))

    def list_names(self, rel: str) -> list[str]:
        p = self.path(rel)
        if not self.fs.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(p)]

    def read_text(self, rel: str) -> str:
        stream = self.fs.open(self.path(rel))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, rel: str, text: str) -> bool:
        """Create a new file; False when it already exists."""
        p = self.path(rel)
        try:
            stream = self.fs.create(p, False)
        except Exception:
            if self.fs.exists(p):
                return False
            raise
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        return True

    def delete_own(self, rel: str) -> None:
        """Remove a folder this process created in the same run (a failed staging write)."""
        self.fs.delete(self.path(rel), True)


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, self.root)

    # -- manifests -------------------------------------------------------
    def _versions(self) -> list[int]:
        names = self._fs.list_names(MANIFEST_DIR)
        return sorted(int(n[1:-5]) for n in names if n.startswith("v") and n.endswith(".json"))

    def manifest(self) -> tuple[int, dict]:
        versions = self._versions()
        if not versions:
            return 0, {}
        v = versions[-1]
        return v, json.loads(self._fs.read_text(f"{MANIFEST_DIR}/v{v:010d}.json"))["tables"]

    def _commit(self, base_version: int, tables: dict, note: str) -> int:
        new = base_version + 1
        body = json.dumps({"version": new, "committed_at": datetime.now(timezone.utc).isoformat(),
                           "note": note, "tables": tables}, sort_keys=True)
        if not self._fs.create_text(f"{MANIFEST_DIR}/v{new:010d}.json", body):
            raise CommitConflictError(f"manifest version {new} already exists under {self.root}")
        return new

    # -- reads -----------------------------------------------------------
    def has(self, name: str) -> bool:
        return name in self.manifest()[1]

    def slices(self, name: str) -> dict:
        return dict(self.manifest()[1].get(name, {}))

    def read(self, name: str, schema: StructType | str, slice_keys: list[str] | None = None) -> DataFrame:
        """Current rows of a table (optionally of some slices), read with its schema."""
        slices = self.slices(name)
        if slice_keys is not None:
            slices = {k: v for k, v in slices.items() if k in slice_keys}
        dirs = [f"{self.root}/{d}" for d in slices.values()]
        if not dirs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*dirs)

    # -- writes ----------------------------------------------------------
    def _write(self, name: str, df: DataFrame, label: str) -> str:
        rel = f"{name}/{label}-{uuid.uuid4().hex[:12]}"
        try:
            df.write.mode("errorifexists").parquet(f"{self.root}/{rel}", compression=COMPRESSION)
        except Exception:
            if self._fs.exists(rel):
                self._fs.delete_own(rel)
            raise
        return rel

    @contextmanager
    def staged(self, name: str, df: DataFrame) -> Iterator[DataFrame]:
        """Rows on disk for as long as the block runs; they belong to no version and are removed after it."""
        rel = self._write(name, df, "staged")
        try:
            yield self.spark.read.schema(df.schema).parquet(f"{self.root}/{rel}")
        finally:
            self._fs.delete_own(rel)

    def _write_all(self, jobs: dict[tuple, tuple[str, DataFrame, str]]) -> dict[tuple, str]:
        """Run independent writes ``{key: (table, frame, label)}`` concurrently; return their folders."""
        if len(jobs) <= 1:
            return {k: self._write(*args) for k, args in jobs.items()}
        with ThreadPoolExecutor(max_workers=min(PARALLEL_WRITES, len(jobs))) as pool:
            futures = {k: pool.submit(self._write, *args) for k, args in jobs.items()}
            return {k: f.result() for k, f in futures.items()}

    def replace_tables(self, frames: dict[str, DataFrame], note: str = "replace") -> int:
        """Replace whole tables together in one commit."""
        version, tables = self.manifest()
        folders = self._write_all({(name,): (name, df, "all") for name, df in frames.items()})
        tables = {**tables, **{name: {"all": folders[(name,)]} for name in frames}}
        return self._commit(version, tables, note)

    def promote(self, name: str, target: str, note: str = "promote") -> int:
        """Let one table take the place of another; only the manifest changes."""
        version, tables = self.manifest()
        rest = {k: v for k, v in tables.items() if k != name}
        return self._commit(version, {**rest, target: tables[name]}, note)

    def replace_slices(self, name: str, frames: dict[str, DataFrame], note: str = "replace slices") -> int:
        """Replace some slices of a table and keep every other slice."""
        version, tables = self.manifest()
        current = dict(tables.get(name, {}))
        for key, df in frames.items():
            current[key] = self._write(name, df, f"slice-{_safe(key)}")
        tables = {**tables, name: current}
        return self._commit(version, tables, note)

    def _write_partitioned(self, name: str, df: DataFrame, key_col: str) -> dict[str, str]:
        """Write all slices of a frame in one job, one folder per value of ``key_col``.

        Each task writes the slices it holds without a shuffle, so a slice that
        holds most of the rows is still written by every task in parallel.
        """
        rel = f"{name}/sliced-{uuid.uuid4().hex[:12]}"
        try:
            (df.withColumn(SLICE_COLUMN, F.col(key_col).cast("string"))
             .write.mode("errorifexists").partitionBy(SLICE_COLUMN)
             .parquet(f"{self.root}/{rel}", compression=COMPRESSION))
        except Exception:
            if self._fs.exists(rel):
                self._fs.delete_own(rel)
            raise
        prefix = f"{SLICE_COLUMN}="
        return {unquote(d[len(prefix):]): f"{rel}/{d}" for d in self._fs.list_names(rel)
                if d.startswith(prefix)}

    def replace_slices_by(self, name: str, df: DataFrame, key_col: str, note: str = "replace slices",
                          keys: Collection[str] = ()) -> int:
        """Replace the slices named by the values of ``key_col`` in ``df``; keep every other slice.

        Slices named in ``keys`` are replaced even if ``df`` has no rows for them.
        """
        version, tables = self.manifest()
        kept = {key: rel for key, rel in tables.get(name, {}).items() if key not in keys}
        current = {**kept, **self._write_partitioned(name, df, key_col)}
        return self._commit(version, {**tables, name: current}, note)

    def commit_slices(self, frames: dict[str, dict[str, DataFrame]], note: str = "commit",
                      drop: dict[str, list[str]] | None = None) -> int:
        """Replace slices of several tables in one commit: ``{table: {slice: frame}}``.

        ``drop`` names slices to remove from the manifest in the same commit.
        """
        version, tables = self.manifest()
        tables = {name: {k: v for k, v in current.items() if k not in (drop or {}).get(name, ())}
                  for name, current in tables.items()}
        folders = self._write_all({(name, key): (name, df, f"slice-{_safe(key)}")
                                   for name, by_key in frames.items() for key, df in by_key.items()})
        for name, by_key in frames.items():
            tables[name] = {**tables.get(name, {}), **{key: folders[(name, key)] for key in by_key}}
        return self._commit(version, tables, note)

    def drop_slices(self, name: str, keys: list[str], note: str = "drop slices") -> int:
        version, tables = self.manifest()
        current = {k: v for k, v in tables.get(name, {}).items() if k not in keys}
        return self._commit(version, {**tables, name: current}, note)

    def rewrite_sliced(self, name: str, transform, schema: StructType, key_col: str, keys: list[str | None],
                       note: str = "rewrite") -> int:
        """Apply a DataFrame transform to some slices of a table in one job and one commit.

        ``keys`` are their values of ``key_col``; a slice left with no rows is dropped.
        """
        version, tables = self.manifest()
        named = {key or NO_VALUE for key in keys}
        current = {k: rel for k, rel in tables.get(name, {}).items() if k not in named}
        dirs = [f"{self.root}/{rel}" for k, rel in tables.get(name, {}).items() if k in named]
        if not dirs:
            return version
        current |= self._write_partitioned(name, transform(self.spark.read.schema(schema).parquet(*dirs)), key_col)
        return self._commit(version, {**tables, name: current}, note)


def _safe(key: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in key)[:64]
