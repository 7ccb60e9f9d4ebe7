"""Session helpers: a builder with sensible defaults and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "postlake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with UTC time, AQE and no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Pin the settings the library's results depend on.

    Post dates are read from text, but instants (the trailing-24-hour window,
    retention ages, batch times) are computed in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. When
    it is unset and Spark runs in local mode (tests, a laptop), a fresh local
    folder is created and set as Spark's checkpoint folder; on any other master this is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postlake-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared checkpoint root for one run's outputs."""
    root = checkpoint_root(spark)
    path = f"{root}/postlake-runs/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's FileSystem (any scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def materialize(df, label: str, partition_by: str | None = None):
    """Write ``df`` as Parquet under the shared checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint (a lost executor
    recomputes nothing upstream), computes the plan once (an RDD checkpoint
    computes it twice unless cached), and stores the rows in columnar form.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"stage-{label}") + "/data"
    df.write.partitionBy(*([partition_by] if partition_by else [])).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
