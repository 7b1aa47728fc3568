"""Price alerts sent while listing messages stream in, and withdrawn when late messages prove them wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.operators.messages import accepted_typed_messages
from estatemill.plans.history import price_changes_of
from estatemill.schema import KEY_COLUMNS, ORDER_COLUMNS
from estatemill.sources.messages import read_listing_stream
from estatemill.streaming.consume import run_to_end

LOG_SCHEMA = (
    "batch int, action string, APN string, county string, partition int, offset bigint, timestamp timestamp, "
    "old_price int, new_price int, change_pct double"
)
ALERT_COLUMNS = [*KEY_COLUMNS, "partition", "offset", "timestamp", "old_price", "new_price", "change_pct"]


def log_price_alerts(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log the alerts that the messages new since the last run send or withdraw; return the whole log.

    Each micro-batch adds its prices to ``root/prices``, works out the price changes of the homes it
    mentions with and without itself, and logs the difference under ``root/alerts``, where it can be
    read at once.  Both are folders of the batch's own, replaced if it is retried.  ``batch`` counts
    from 1.  A changed alert is withdrawn as it was sent and sent anew.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        prices = accepted_typed_messages(batch).select(*KEY_COLUMNS, *ORDER_COLUMNS, "price")
        prices.write.mode("overwrite").parquet(f"{root}/prices/batch_id={batch_id}")
        seen = spark.read.schema(prices.schema).parquet(f"{root}/prices").filter(F.col("batch_id") <= batch_id)
        mentioned = seen.filter(F.col("batch_id") == batch_id).select(*KEY_COLUMNS).distinct()
        of_homes = seen.join(mentioned, KEY_COLUMNS, "left_semi")

        def alerts(messages: DataFrame) -> DataFrame:
            return price_changes_of(messages.dropDuplicates(["partition", "offset"])).select(*ALERT_COLUMNS)

        now, before = alerts(of_homes), alerts(of_homes.filter(F.col("batch_id") < batch_id))
        # One alert per message, before and now: where they differ, the old one goes and the new one comes.
        both = now.select("partition", "offset", F.struct(*ALERT_COLUMNS).alias("now")).join(
            before.select("partition", "offset", F.struct(*ALERT_COLUMNS).alias("before")), ["partition", "offset"], "full"
        )
        changed = both.filter(~F.col("now").eqNullSafe(F.col("before")))
        actions = F.array(F.struct(F.lit("withdrawn").alias("action"), F.col("before").alias("alert")), F.struct(F.lit("sent").alias("action"), F.col("now").alias("alert")))
        log = changed.select(F.explode(actions).alias("a")).filter("a.alert IS NOT NULL")
        log.select(F.lit(batch_id + 1).alias("batch"), "a.action", "a.alert.*").write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")

    stream = read_listing_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(write), f"{root}/checkpoint")
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/alerts").drop("batch_id")


def standing_alerts(log: DataFrame) -> DataFrame:
    """Alerts that were sent and not withdrawn since: of each message the last one sent, if it stands."""
    last = F.max_by(F.struct("action", *ALERT_COLUMNS), F.struct("batch", F.col("action") == "sent")).alias("a")
    return log.groupBy("partition", "offset").agg(last).filter("a.action = 'sent'").select(*[f"a.{c}" for c in ALERT_COLUMNS])
