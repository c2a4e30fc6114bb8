"""Where jobs keep the files they write for themselves.

Intermediate tables, checkpoints and stores live under the folder that
``spark.checkpoint.dir`` names, which on a cluster is shared storage that
survives the loss of any executor. Jobs never fall back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest derived lookup table that is broadcast to every task: at most this
# many rows and about this many bytes; above either, the join shuffles. The
# session settings popweave.broadcast.maxRows and popweave.broadcast.maxBytes
# override them.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024
ROW_LIMIT_SETTING = "popweave.broadcast.maxRows"
BYTE_LIMIT_SETTING = "popweave.broadcast.maxBytes"

# Bytes counted per value on top of its text length when sizing a table.
VALUE_OVERHEAD_BYTES = 8


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/popweave/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage, so later
    steps read the stored rows (with their partitioning and order) instead of
    recomputing them. The rows are persisted while the checkpoint is written,
    so the plan runs once rather than once for the action and once more for
    the checkpoint files."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def store_rows(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back:
    later steps share the stored rows, which survive the loss of an executor.
    Every call writes a folder of its own, so no run sees an earlier run's
    rows."""
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_size(df: DataFrame) -> tuple[int, int]:
    """Row count and an upper estimate of the bytes of ``df`` (the text length
    of every value plus a fixed cost per value), from one aggregate."""
    per_row = F.lit(0)
    for name in df.columns:
        per_row = per_row + F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0)) + VALUE_OVERHEAD_BYTES
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(per_row), F.lit(0))).first()
    return int(rows), int(size)


def broadcast_if_small(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Mark a derived lookup table for broadcast only when it is proven to
    hold at most ``max_rows`` rows and about ``max_bytes`` bytes (by default
    the session settings, else the module limits); otherwise joins with it
    shuffle.

    The table is computed once, into a folder of its own under the checkpoint
    root; the measurement and the join both read that copy. Nothing stays
    cached, so a later run in the same session computes its own table from
    the input as it is then."""
    conf = df.sparkSession.conf
    if max_rows is None:
        max_rows = int(conf.get(ROW_LIMIT_SETTING, str(BROADCAST_ROW_LIMIT)))
    if max_bytes is None:
        max_bytes = int(conf.get(BYTE_LIMIT_SETTING, str(BROADCAST_BYTE_LIMIT)))
    stored = store_rows(df, "lookup")
    rows, size = table_size(stored)
    return F.broadcast(stored) if rows <= max_rows and size <= max_bytes else stored
