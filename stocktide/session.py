"""Spark session setup and helpers for materializing intermediate results to shared storage."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Performance tuning only; these settings never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Dictionary encoding is wasted on these columns: Parquet would build and discard one per file.
_HIGH_CARDINALITY_COLUMNS = ("event_id", "event_time", "_ingested_at", "window_start")

# IDs and timestamps are mostly unique, so they only compress under a codec with entropy coding.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in _HIGH_CARDINALITY_COLUMNS
    },
}

# Spark's default size estimate for a table without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def session_builder(app_name: str = "stocktide") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may do without one; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stocktide-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/stocktide-{uuid.uuid4().hex}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    spark = df.sparkSession
    get_checkpoint_dir(spark)
    checkpointed = df.checkpoint()
    if estimate_bytes(checkpointed) < _UNKNOWN_BYTES:
        return checkpointed
    # A checkpoint inherits its plan's size estimate, which every self-join squares. In a loop it
    # would grow until planning stalls, so rebuild the DataFrame from its RDD to drop the estimate.
    jdf = checkpointed._jdf
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a large ``df`` as Parquet in the checkpoint directory; files are not cleaned up.

    Unlike a checkpoint, this does not preserve partitioning, but it supports column pruning.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a Spark job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
