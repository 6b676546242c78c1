"""Streaming sources: sockets, message topics and folders of table files.

Every source is normalised to the shape the streaming jobs expect, so the
same transformation runs on a live topic, a socket or a replayed folder:

* log lines:    ``received_at timestamp_ntz, host string, line string``
* view records: ``kafka_offset, kafka_partition, topic, record_key,
  record_value, record_ts``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.session import path_exists
from lessonlens.sources.tables import SCHEMAS, table_path


def socket_lines(spark: SparkSession, host: str, port: int, source_host: str | None = None) -> DataFrame:
    """Text lines from a TCP endpoint, stamped with their arrival time."""
    raw = (spark.readStream.format("socket").option("host", host).option("port", port)
           .option("includeTimestamp", "true").load())
    return raw.select(F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
                      F.lit(source_host or f"{host}:{port}").alias("host"),
                      F.col("value").alias("line"))


def kafka_records(spark: SparkSession, servers: str, topics: str,
                  starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Records of the subscribed topics in the view-record shape.

    Offsets are tracked in the query's checkpoint, not by a consumer group,
    so a restarted query resumes exactly where its last committed batch
    ended.  Needs the Kafka connector on the class path.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return view_records(reader.load())


def view_records(messages: DataFrame) -> DataFrame:
    """Messages as the Kafka connector reads them, in the view-record shape."""
    return messages.select(F.col("offset").alias("kafka_offset"),
                           F.col("partition").alias("kafka_partition"), "topic",
                           F.col("key").alias("record_key"), F.col("value").alias("record_value"),
                           F.col("timestamp").cast("timestamp_ntz").alias("record_ts"))


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A platform table read as a stream of its files, with the declared schema.

    ``<base>/<name>.parquet`` may be a folder of files (each new file is new
    input) or a single file, which is then picked out of its folder.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def folder_stream(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file under ``folder`` as a stream with table ``name``'s schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())
