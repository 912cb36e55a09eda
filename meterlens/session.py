"""Session construction and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "meterlens.output.dir"


def build_session(master: str | None = None, app_name: str = "meterlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on.

    Zone-less timestamps are compared and printed in UTC, adaptive query
    execution re-plans joins and coalesces small shuffle partitions, and the
    skew-join rule splits hot partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Raises if the session names none: intermediate tables must live on
    storage every executor can reach, never on a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared folder so ``checkpoint()`` works."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def output_root(spark: SparkSession) -> str:
    """Where jobs run through ``queries`` write their tables.

    ``meterlens.output.dir`` if set, else a folder under the shared
    checkpoint folder.
    """
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    return shared_dir(spark) + "/meterlens-tables"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def checkpoint(df, eager: bool = True):
    """Reliable checkpoint in the shared folder (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def saved(df):
    """Write a table to a new folder in the shared folder and read it back.

    For wide tables that are scanned several times: compressed columns take a fraction of
    a checkpoint's disk, and each scan reads only those it uses.
    """
    path = f"{shared_dir(df.sparkSession)}/saved-{new_run_id()}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
