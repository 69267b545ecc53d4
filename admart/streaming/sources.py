"""Streaming reads of landing folders and the two kinds of restart-safe output.

* Append-only outputs (detail rows, deduplicated rows, typed lines) use
  Spark's file sink: together with the query's checkpoint it commits each
  micro-batch exactly once, so a stop and restart neither loses nor repeats
  rows, and readers see only committed files.
* Running aggregates use a changelog. Each micro-batch of an update-mode
  aggregation holds the new absolute values of the keys it touched; it is
  written to its own ``batch_id=N`` folder, replacing that folder if the
  batch is replayed after a failure, so the write is idempotent. The
  current value of a key is its row from the highest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def _is_folder(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` (names matching ``name_glob``) as a stream with a declared schema.

    A ``name_glob`` without ``*`` names one table in ``folder``: a file or a folder of files.

    ``max_files_per_trigger`` bounds how many new files one micro-batch takes,
    which bounds the batch size when a backlog has built up.
    """
    reader = spark.readStream.schema(schema)
    if "*" in name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    else:
        folder = f"{folder.rstrip('/')}/{name_glob}"
        if not _is_folder(spark, folder):
            # Spark takes a plain path for a folder, but a pattern may fit a file.
            folder = f"{folder[:-1]}[{folder[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def append_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    available_now: bool = True,
    interval: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once file commits.

    With ``available_now`` the query processes everything that has arrived
    and stops; otherwise it runs on a processing-time trigger.
    """
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer.outputMode("append"), available_now, interval).start()


def write_changelog_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch of updated aggregates into its own batch folder (replaced on replay)."""
    (
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def publish_updates(
    aggregated: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run an update-mode streaming aggregation, publishing each batch's updated keys to a changelog."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_changelog_batch(df, batch_id, path))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, interval).start()


def latest_values(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Current value of every key in a changelog: its row from the highest batch.

    Keys compare with null equal to null (they are grouping keys), so a null
    key is one group, as in the aggregation that produced it.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    log = spark.read.schema(full).parquet(path)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v"))
    return latest.select(*[F.col(f.name) if f.name in keys else F.col(f"v.{f.name}").alias(f.name) for f in schema.fields])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
