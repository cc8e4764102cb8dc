"""Session helpers: a local session for tests and scripts, and shared paths.

Jobs never create their own session; they take one as an argument.  Paths for
tables and checkpoints come from the session's configuration, so on a cluster
they point at shared storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Optional session setting naming the folder that holds the named tables this
# library writes; when unset, the session's SQL warehouse folder is used.
WAREHOUSE_CONF = "spark.staybook.tables.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, scratch: str | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect (AQE on, UI off).

    ``scratch`` (a folder the caller created) receives the warehouse and the
    checkpoint folder when given; otherwise existing settings are kept.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("staybook")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    if scratch is not None:
        builder = builder.config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        builder = builder.config(WAREHOUSE_CONF, os.path.join(scratch, "tables"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if scratch is not None and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds this library's named tables."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder named by ``spark.checkpoint.dir``.

    A local session without one uses a ``_checkpoints`` folder under the table
    root; on a cluster the setting is required, since executors must share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = warehouse_root(spark) + "/_checkpoints"
    return root.rstrip("/")


def reliable_checkpoint(df):
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    Used where one intermediate feeds several passes.  The checkpoint folder
    is the cluster's ``spark.checkpoint.dir``; only when the session names none
    is one set below the table root.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df):
    """Write ``df`` as Parquet in the checkpoint folder and read it back.

    For large intermediates with repeated values: their columns take a fraction
    of the room there that the rows of a checkpoint do.
    """
    path = f"{checkpoint_root(df.sparkSession)}/stored-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
