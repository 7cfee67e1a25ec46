"""Small file-system helpers over the Hadoop FileSystem of the session.

These touch metadata only (existence, directory listings, sizes); data is
always read and written through Spark.  Scratch space comes from the shared
folder the cluster names in ``spark.checkpoint.dir``, never from a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-directories of ``path`` (empty when it does not exist)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path`` (empty when it does not exist)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that appears whole or not at all."""
    fs, p = _jvm_path(spark, path)
    _, part = _jvm_path(spark, f"{path}.part")
    out = fs.create(part, True)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if not fs.rename(part, p):
        raise OSError(f"could not write {path}")


def dir_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path``."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: scratch data must live where every
    executor (and a restarted job) can reach it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; scratch data needs a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for this run's scratch data."""
    return f"{checkpoint_root(spark)}/sessionlake-{label}-{uuid.uuid4().hex[:12]}"


def new_name() -> str:
    """A name that no other run has."""
    return uuid.uuid4().hex


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that writes a frame under the checkpoint folder and reads it again, which cuts
    its lineage.  The files are removed at the end of the ``with`` block."""
    paths = []

    def keep(df: DataFrame, label: str) -> DataFrame:
        paths.append(scratch_path(spark, label))
        df.write.parquet(paths[-1])
        return spark.read.schema(df.schema).parquet(paths[-1])

    try:
        yield keep
    finally:
        for path in paths:
            remove_own(spark, path, made_by_us=True)


def remove_own(spark: SparkSession, path: str, made_by_us: bool) -> None:
    """Delete a scratch path this run created itself; refuses anything else."""
    if not made_by_us:
        raise ValueError("only scratch paths created in this run may be removed")
    fs, p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
