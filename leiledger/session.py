"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Codec of tables below the shared folder: register text packs to about half of what the default codec gives.
TABLE_CODEC = "zstd"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app: str = "leiledger", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with AQE on, UTC time and no web UI.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``, the folder below which
    jobs write their tables; on a cluster it is a shared folder set by the
    cluster, and a local session gets one only when the caller passes it.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_shared_dir(spark: SparkSession, folder: str) -> None:
    """Use ``folder`` as the shared folder when the session has none (local runs and tests)."""
    if not spark.conf.get(CHECKPOINT_CONF, None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables, from ``spark.checkpoint.dir``.

    Jobs write their stored tables, quarantine rows and run logs below it, so
    that a lost executor never loses committed output and lineage stays short.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/leiledger/{job}/{uuid.uuid4().hex}"


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh table below the shared folder and read back.

    For rows that several outputs read: they are computed once, survive the
    loss of an executor, are read by the column, and have a size that Spark
    knows when it decides whether to broadcast them.
    """
    path = f"{new_output_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path, compression=TABLE_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_row(spark: SparkSession, **values: Column) -> DataFrame:
    """A table of one row in one partition, made without starting Python workers."""
    return spark.range(0, 1, 1, 1).select(*[value.alias(name) for name, value in values.items()])


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to a table folder that matches ``path`` has ever finished; storage errors are raised."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker))
