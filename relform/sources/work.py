"""Where jobs keep intermediate and published data.

Jobs write only below the shared folder that the session names in
``spark.checkpoint.dir``, never to a machine-local folder, so that every executor
sees the same files and a lost executor's work can be read or recomputed.
"""

from __future__ import annotations

import tempfile
import threading
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"

COMPRESSION = "zstd"
"""Codec of stored tables; Spark's default, snappy, leaves them larger."""


def work_root(spark: SparkSession) -> str:
    """The shared working folder of this session.

    It is ``spark.checkpoint.dir``.  Only a local-mode session without that setting
    gets a fresh temporary folder, which is then also used for checkpoints.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder that every executor can read and write")
        root = tempfile.mkdtemp(prefix="relform-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, kind: str) -> str:
    """A folder below the working root that no earlier run has used."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/relform/{kind}/{stamp}-{uuid.uuid4().hex[:12]}"


_scope = threading.local()


@contextmanager
def staging_under(folder: str):
    """Keep the intermediate tables this thread writes below ``folder`` (for example
    the snapshot being written), so they stay with the output they were made for."""
    previous = getattr(_scope, "folder", None)
    _scope.folder = folder
    try:
        yield
    finally:
        _scope.folder = previous


def materialize(df: DataFrame, kind: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and continue from
    there.

    Later actions read the table instead of recomputing the lineage (with column
    pruning), and a lost executor does not force a recomputation from the source.
    """
    folder = getattr(_scope, "folder", None)
    if folder:
        path = f"{folder}/{kind}-{uuid.uuid4().hex[:12]}"
    else:
        path = new_location(df.sparkSession, kind)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.parquet(path)
