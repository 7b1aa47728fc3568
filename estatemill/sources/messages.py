"""The listing topic: publishing envelopes and reading them back, on Kafka or as files.

Offline, a topic is a folder of Parquet envelope files with Spark's Kafka source schema
(``key, value, topic, partition, offset, timestamp``), so the same consumers run on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatemill.operators.messages import encode_listings, message_key
from estatemill.schema import ENVELOPE_SCHEMA, LISTING_TOPIC
from estatemill.sources.tables import spread, stream_path

HEADERS_TYPE = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))


def listing_envelopes_of(
    wire: DataFrame,
    time_col: str = "fetched_at",
    topic: str = LISTING_TOPIC,
    partitions: int = 16,
    header_cols: list[str] | None = None,
    first_offset: int = 0,
) -> DataFrame:
    """Envelopes for cleaned wire listings.

    ``key`` is the JSON of (APN, county), so all messages of one property share a key and a
    topic partition.  ``timestamp`` is the listing's ``time_col``.  ``partition`` is a hash of
    the key and ``offset`` a unique id from ``first_offset`` on, as a broker would assign.
    ``header_cols`` are columns that travel beside the listing as message headers.
    """
    key = message_key(F.col("APN"), F.col("county"))
    headers = [F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in header_cols or []]
    keyed = wire.withColumns({"_key": key, "_headers": F.array(*headers)})
    value_df = encode_listings(keyed, keep=["_key", "_headers", time_col])
    return value_df.select(
        F.col("_key").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("_key"), F.lit(partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + first_offset).alias("offset"),
        F.col(time_col).alias("timestamp"),
        *([F.col("_headers").alias("headers")] if headers else []),
    )


def publish_listings(
    wire: DataFrame,
    target: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    time_col: str = "fetched_at",
    topic: str = LISTING_TOPIC,
    header_cols: list[str] | None = None,
    first_offset: int = 0,
    mode: str = "append",
) -> None:
    """Write cleaned listings as keyed JSON messages.

    ``fmt='kafka'`` sends them to the broker named in ``options`` (``kafka.bootstrap.servers``)
    with the topic's name as ``topic``; any other format writes envelope files under
    ``target``, by default beside those already there.  A failed send fails the job: errors are reported, never ignored.
    """
    env = listing_envelopes_of(wire, time_col=time_col, topic=topic, header_cols=header_cols, first_offset=first_offset)
    if fmt == "kafka":
        writer = env.drop("partition", "offset", "timestamp").write.format("kafka")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    env.write.mode(mode).format(fmt).save(target)


def read_listing_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    topic: str = LISTING_TOPIC,
    max_files_per_trigger: int | None = None,
    headers: bool = False,
) -> DataFrame:
    """Subscribe to the listing topic from the earliest message; envelopes with a fixed schema.

    With ``fmt='kafka'`` this is Spark's Kafka source subscribed to ``topic`` from the earliest
    offsets (``source`` names the bootstrap servers).  Otherwise ``source`` is a folder of
    envelope files read as a file stream; envelopes of other topics are dropped.  ``headers``
    adds the message headers.
    """
    schema = T.StructType([*ENVELOPE_SCHEMA.fields, *([T.StructField("headers", HEADERS_TYPE)] if headers else [])])
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("includeHeaders", headers)
        )
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*schema.names)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return spread(reader.load(stream_path(spark, source)).filter(F.col("topic") == topic))
