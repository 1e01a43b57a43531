"""Intermediate tables on storage that every executor can read.

A table written once to the session's checkpoint folder cuts the lineage of a
long job: after the loss of an executor only the current step runs again, and a
table that several steps read is computed once.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Folders named since the innermost ``intermediate_tables`` of this thread began.
_named: ContextVar[list[str] | None] = ContextVar("named", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's checkpoint folder (``spark.checkpoint.dir``).

    When none is set, a local-mode session (one machine, as in tests) gets a
    fresh temporary folder; on a cluster a shared folder must be configured.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is not None:
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forumlens-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share before running this job")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for ``name`` under the session's checkpoint folder."""
    ensure_checkpoint_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"
    if (named := _named.get()) is not None:
        named.append(path)
    return path


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete at the end what was written inside to folders from ``fresh_folder``.

    For steps that write their result to a folder named before: no DataFrame made
    inside can be read afterwards. After an error everything stays, to be looked at.
    """
    token = _named.set([])
    try:
        yield
        for path in _named.get():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    finally:
        _named.reset(token)


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return the written table."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(spark: SparkSession, path: str) -> bool:
    """Whether a table or model at ``path`` was written to its end."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)
