"""Message topics: landed tables, live streams and sinks.

A topic is a DataFrame of (kafka_partition, kafka_offset, kafka_timestamp,
message_value). The same code reads a landed Parquet copy of a topic, a folder
that grows as messages land, or a broker through Spark's Kafka connector when
it is on the classpath; only the format and options change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.messages import value_text
from riskline.sources.storage import child_names, is_folder
from riskline.sources.tables import read_table, table_path

TOPIC_SCHEMA = ("kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, "
                "message_value binary")


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed topic as a batch DataFrame."""
    return read_table(spark, data_dir, name)


def topic_stream(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None,
                 starting: str = "earliest", max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as a streaming DataFrame with the landed-topic columns.

    For ``fmt='kafka'`` the broker options (``kafka.bootstrap.servers``,
    ``subscribe``) come in ``options`` and ``starting`` sets
    ``startingOffsets``; like any start position it applies only when the
    query has no checkpoint yet. File sources always start at the beginning and
    refuse any other start; see :func:`landed_topic_stream` for later ones.
    """
    if fmt != "kafka" and starting != "earliest":
        raise ValueError(f"a {fmt} topic can only be read from the earliest message, not from {starting!r}")
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", starting)
        # Split offset ranges over every core even when the topic has few partitions.
        opts.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                          F.col("timestamp").alias("kafka_timestamp"), F.col("value").alias("message_value"))
    reader = spark.readStream.format(fmt).schema(TOPIC_SCHEMA).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def _landings(spark: SparkSession, data_dir: str, name: str) -> tuple[str, dict]:
    """Where a topic's files lie, and the options that pick them."""
    if is_folder(spark, table_path(data_dir, name)):
        return table_path(data_dir, name), {}
    return data_dir, {"pathGlobFilter": f"{{{name}.parquet,{name}-*.parquet}}"}


def start_offsets(spark: SparkSession, data_dir: str, name: str, saved: str, since: str | None = None) -> dict[int, int]:
    """The first offset to read in each partition when only later messages count; one entry a partition.

    At the first call this is the offset after the last one that the topic holds or, with
    ``since``, the lowest one whose message came at or after that time. It is saved in
    the folder ``saved`` and read back from there ever after, so a restart continues
    from the same place however much has landed meanwhile.
    """
    if "_SUCCESS" not in child_names(spark, saved):
        path, options = _landings(spark, data_dir, name)
        later = F.col("kafka_timestamp") >= F.lit(since).cast("timestamp") if since else F.lit(False)
        held = spark.read.schema(TOPIC_SCHEMA).options(**options).parquet(path).groupBy("kafka_partition").agg(
            F.coalesce(F.min(F.when(later, F.col("kafka_offset"))), F.max("kafka_offset") + 1).alias("first_offset"))
        held.coalesce(1).write.mode("overwrite").parquet(saved)
    rows = spark.read.schema("kafka_partition int, first_offset bigint").parquet(saved).collect()
    return {r["kafka_partition"]: r["first_offset"] for r in rows}


def landed_topic_stream(spark: SparkSession, data_dir: str, name: str, starting: str = "earliest",
                        start_dir: str | None = None, since: str | None = None, **kwargs) -> DataFrame:
    """Stream a topic landed as ``<name>.parquet`` in a data folder.

    The file source watches the folder and picks the topic's files by name:
    ``<name>.parquet`` and later landings ``<name>-<suffix>.parquet`` join the
    stream as they appear. A topic landed as a folder of part files is streamed
    from that folder.

    With ``starting='latest'`` only messages beyond those held at the first start (or
    from the time ``since`` on) count; ``start_dir`` keeps that position next to the checkpoint.
    """
    path, options = _landings(spark, data_dir, name)
    options |= kwargs.pop("options", None) or {}
    if starting == "earliest":
        return topic_stream(spark, path, options=options, **kwargs)
    if starting != "latest" or not start_dir:
        raise ValueError(f"a landed topic starts at 'earliest', or at 'latest' with a folder for the position, not at {starting!r}")
    first = start_offsets(spark, data_dir, name, start_dir, since)
    stream = topic_stream(spark, path, options=options, **kwargs)
    if not first:
        return stream
    known = F.create_map(*[F.lit(x) for pair in first.items() for x in pair])
    return stream.filter(F.col("kafka_offset") >= F.coalesce(F.try_element_at(known, F.col("kafka_partition")), F.lit(0)))


def decoded(topic: DataFrame) -> DataFrame:
    """Topic rows with the payload decoded as UTF-8 text in ``value``."""
    return topic.select("kafka_partition", "kafka_offset", "kafka_timestamp",
                        value_text(F.col("message_value")).alias("value"))


def write_messages(msgs: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write a batch of messages (a ``value`` column plus any keys) to a folder or topic."""
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("kafka.acks", "all")
        msgs.select(F.col("value").cast("binary").alias("value")).write.format("kafka").options(**opts).save()
        return
    msgs.write.mode("overwrite").format(fmt).options(**opts).save(target)
