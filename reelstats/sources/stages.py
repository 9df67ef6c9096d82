"""Stage tables: parquet folders written whole or not at all.

A stage is written to a hidden temporary folder beside its final place and
renamed into place once Spark has committed every file, so a reader never
sees half a table and a rerun after a lost executor or a stopped job simply
writes again. Finished stages are reused on restart.

Versioned tables (the film catalog, the current ratings) keep each commit in
``<name>/v<NNNNNN>``; the highest version that holds ``_SUCCESS`` is the
current one. A ledger of applied batch ids makes a repeated batch a no-op.

All file operations go through the Hadoop FileSystem of the path, so the
same code works on a local folder and on a cluster's shared store.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import ensure_checkpoint_dir


def fingerprint(*parts: object) -> str:
    """A short stable id for a run's inputs and parameters."""
    text = "|".join(str(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def source_state(spark: SparkSession, *paths: str) -> str:
    """A short id for the files under some paths; it changes when a file is
    added, removed or written again. Only names, sizes and times are read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(list(paths)).select("path", "length", "modificationTime"))
    total = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return fingerprint(*paths, *files.agg(F.count(F.lit(1)), total).first())


class StageStore:
    """Parquet stage tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    @classmethod
    def for_run(cls, spark: SparkSession, job: str, source: str | list[str],
                *parameters: object) -> "StageStore":
        """The store for one job over the files under ``source`` as they are
        now, below the shared checkpoint folder. A restarted job finds its
        finished stages; new or changed files start afresh."""
        base = ensure_checkpoint_dir(spark).rstrip("/")
        state = source_state(spark, *([source] if isinstance(source, str) else source))
        return cls(spark, f"{base}/reelstats-stages/{job}-{fingerprint(job, state, *parameters)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def done(self, name: str) -> bool:
        return self._exists(f"{self.path(name)}/_SUCCESS")

    def names(self, prefix: str) -> list[str]:
        """The stages whose name starts with ``prefix``."""
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        return [x for s in self._fs.listStatus(root) if (x := s.getPath().getName()).startswith(prefix)]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def _write_folder(self, df: DataFrame, final: str) -> None:
        tmp = f"{self.root}/_tmp/{final.rsplit('/', 1)[-1]}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(tmp)
        parent = self._Path(final).getParent()
        self._fs.mkdirs(parent)
        if not self._fs.rename(self._Path(tmp), self._Path(final)):
            raise RuntimeError(f"could not move stage into place: {final}")

    def write(self, name: str, df, reuse: bool = True) -> DataFrame:
        """Write ``df`` (a DataFrame, or a function that builds one – called
        only when the stage is missing) as stage ``name`` and return the
        stored table. A finished stage is reused (or refused when ``reuse``
        is false); nothing is ever deleted."""
        if self.done(name):
            if reuse:
                return self.read(name)
            raise RuntimeError(f"stage already written: {self.path(name)}")
        if self._exists(self.path(name)):
            raise RuntimeError(f"unfinished folder in the way of a stage: {self.path(name)}")
        if callable(df):
            df = df()
        self._write_folder(df, self.path(name))
        return self.read(name)

    # versioned tables -------------------------------------------------

    def versions(self, name: str) -> list[int]:
        folder = self._Path(self.path(name))
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            leaf = status.getPath().getName()
            if leaf.startswith("v") and leaf[1:].isdigit():
                if self._exists(f"{self.path(name)}/{leaf}/_SUCCESS"):
                    found.append(int(leaf[1:]))
        return sorted(found)

    def current_version(self, name: str) -> int | None:
        found = self.versions(name)
        return found[-1] if found else None

    def read_current(self, name: str) -> DataFrame | None:
        version = self.current_version(name)
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path(name)}/v{version:06d}")

    def commit_version(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the next version of table ``name``; the rename of a
        finished folder is the commit."""
        version = (self.current_version(name) or 0) + 1
        target = f"{self.path(name)}/v{version:06d}"
        while self._exists(target):
            version += 1
            target = f"{self.path(name)}/v{version:06d}"
        self._write_folder(df, target)
        return version

    # batch ledger -----------------------------------------------------

    def batch_applied(self, name: str, batch_id: str) -> int | None:
        """The version that applied ``batch_id`` to table ``name``, if any."""
        folder = f"{self.path(name)}/_batches"
        marker = self._Path(f"{folder}/{batch_id}")
        if not self._fs.exists(marker):
            return None
        stream = self._fs.open(marker)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            version = int(reader.readLine().strip())
        finally:
            stream.close()
        if version not in self.versions(name):
            return None
        return version

    def record_batch(self, name: str, batch_id: str, version: int) -> None:
        folder = f"{self.path(name)}/_batches"
        self._fs.mkdirs(self._Path(folder))
        out = self._fs.create(self._Path(f"{folder}/{batch_id}"), True)
        try:
            out.write(bytearray(f"{version}\n", "utf-8"))
        finally:
            out.close()


_SCRATCH: dict[int, StageStore] = {}


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder
    and return the table read back: the plan is computed one time and later
    steps start from the files, so lineage stays short and survives lost
    executors. (A DataFrame checkpoint would compute the plan twice.)"""
    spark = df.sparkSession
    key = id(spark)
    if key not in _SCRATCH:
        base = ensure_checkpoint_dir(spark).rstrip("/")
        _SCRATCH[key] = StageStore(spark, f"{base}/reelstats-steps/{uuid.uuid4().hex}")
    store = _SCRATCH[key]
    name = f"{label}-{uuid.uuid4().hex[:12]}"
    store._write_folder(df, store.path(name))
    return store.read(name)
