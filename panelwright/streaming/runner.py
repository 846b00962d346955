"""Read tables as streams and run streaming queries until all available data is processed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelwright.session import session_settings
from panelwright.sources.files import StorePath

MIN_BATCHES = 3
MAX_BATCH_BYTES = 128 << 30
LANDING_FILE_BYTES = 128 << 20

# Keep streaming state on executor disks, backed by the checkpoint, instead of on the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(
    spark: SparkSession, path: str, schema: str, work_dir: str, staged: bool = False
) -> DataFrame:
    """Stream a Parquet table with an explicit schema, in micro-batches of bounded size.

    A directory is read in place, regardless of its file count. A table that is overwritten rather than appended to must
    be ``staged``: each run appends the new rows to ``work_dir/landing`` and streams from there. A single file is always
    staged because Spark cannot stream it. The first run's mode is recorded in ``work_dir`` and enforced on later runs.
    """
    source = StorePath(spark, path)
    landing_dir = f"{work_dir}/landing"
    in_place_marker, landing_marker = (
        StorePath(spark, f"{work_dir}/_READS_{mode}")
        for mode in ("IN_PLACE", "LANDING")
    )
    staged = staged or source.is_file() or landing_marker.exists()
    size_bytes = source.size()
    if staged and in_place_marker.exists():
        raise ValueError(
            f"The stream in {work_dir} reads a folder in place. To stage its input, start it in a new one."
        )
    (landing_marker if staged else in_place_marker).touch()
    reader = spark.readStream.schema(schema)
    if not staged:
        return reader.option(
            "maxBytesPerTrigger", min(size_bytes // MIN_BATCHES + 1, MAX_BATCH_BYTES)
        ).parquet(path)

    df = spark.read.schema(schema).parquet(path)
    num_files = max(MIN_BATCHES, math.ceil(size_bytes / LANDING_FILE_BYTES))
    if StorePath(spark, landing_dir).exists():
        df = df.exceptAll(spark.read.schema(schema).parquet(landing_dir))
    df.repartition(num_files).write.mode("append").parquet(landing_dir)
    files_per_batch = min(
        num_files // MIN_BATCHES, MAX_BATCH_BYTES // LANDING_FILE_BYTES
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Process all available data in micro-batches, then stop. The next call resumes from ``checkpoint_dir``."""
    state_store_conf = {
        name: spark.conf.get(name, default)
        for name, default in ROCKSDB_STATE_CONF.items()
    }
    with session_settings(spark, state_store_conf):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
