"""When homes are on the market, kept current while listing messages stream in.

A home's sightings are held as sessions: stretches without a gap of more than a limit.  They lie in a
catalog table with one row per home, stored in parts, so a batch reads and writes only the parts of the
homes that it mentions.  A late sighting widens or joins sessions as if it had been there from the start.
The gaps between a home's sessions are the times when it was off the market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatemill.operators import messages as M
from estatemill.schema import KEY_COLUMNS
from estatemill.sources.messages import read_listing_stream
from estatemill.sources.parts import create_in_parts, parts_holding, read_parts, update_parts
from estatemill.streaming.consume import run_to_end

SESSIONS = "array<struct<session_start:timestamp,session_end:timestamp,messages:bigint>>"
# ``before`` and ``last_seen_before`` are the state without the home's last batch, so that a retried one starts from it.
HOME_SCHEMA = f"APN string, county string, batch int, sessions {SESSIONS}, last_seen timestamp, before {SESSIONS}, last_seen_before timestamp"
GAP_COLUMNS = [*KEY_COLUMNS, "last_seen", "back_at"]
LOG_SCHEMA = "batch int, action string, APN string, county string, last_seen timestamp, back_at timestamp"


def merge_sessions(intervals: DataFrame, limit: str) -> DataFrame:
    """Per home its ``sessions``, from intervals (``session_start, session_end, messages``) of any order.

    Two intervals are one session if at most ``limit`` lies between them.
    """
    order = Window.partitionBy(*KEY_COLUMNS).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("session_start") > reached + F.expr(f"INTERVAL {limit}")
    numbered = intervals.withColumn("starts", F.coalesce(starts, F.lit(False)).cast("int")).withColumn("session", F.sum("starts").over(order))
    whole = numbered.groupBy(*KEY_COLUMNS, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("messages").alias("messages")
    )
    listed = F.array_sort(F.collect_list(F.struct("session_start", "session_end", "messages")))
    return whole.groupBy(*KEY_COLUMNS).agg(listed.alias("sessions"), F.max("session_end").alias("last_seen"))


def _updated_homes(batch: DataFrame, number: int, name: str, limit: str) -> DataFrame:
    """New rows of the homes that the batch mentions."""
    accepted, _ = M.split_rejects(M.classify_messages(batch))
    # Sightings of one hour never lie apart; a home seen very often shrinks to a few rows before any shuffle.
    seen = accepted.groupBy(*KEY_COLUMNS, F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("messages")
    )
    seen = seen.drop("hour").persist()
    try:
        repeated = F.col("batch") == number
        held = parts_holding(name, seen).join(seen.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_semi").select(
            *KEY_COLUMNS,
            F.when(repeated, F.col("before")).otherwise(F.col("sessions")).alias("before"),
            F.when(repeated, F.col("last_seen_before")).otherwise(F.col("last_seen")).alias("last_seen_before"),
        )
        merged = merge_sessions(seen.unionByName(held.select(*KEY_COLUMNS, F.inline("before"))), limit)
        homes = merged.join(held, KEY_COLUMNS, "left").withColumn("batch", F.lit(number)).persist()
        homes.count()
        return homes
    finally:
        seen.unpersist()


def _follow(spark: SparkSession, source: str, name: str, root: str, limit: str, report=None, max_files_per_trigger: int | None = None) -> None:
    create_in_parts(name, spark.createDataFrame([], HOME_SCHEMA), KEY_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        homes = _updated_homes(batch, batch_id + 1, name, limit)
        try:
            if report:
                report(homes, batch_id + 1)
            update_parts(name, homes, ["batch"], load=batch_id + 1)
        finally:
            homes.unpersist()

    # A message captured again is dropped however late it comes: the ids of all messages are kept as state.
    stream = M.distinct_envelopes(read_listing_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    run_to_end(stream.writeStream.foreachBatch(write), f"{root}/checkpoint")


def follow_sessions(spark: SparkSession, source: str, name: str, root: str, limit: str = "3 DAYS", max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the sessions in table ``name`` up to date with the messages new since the last run; return them all.

    They can be read after every batch.  ``root`` keeps the checkpoint.  ``limit`` is an hour or more.
    """
    _follow(spark, source, name, root, limit, max_files_per_trigger=max_files_per_trigger)
    return sessions_in(spark, name)


def sessions_in(spark: SparkSession, name: str) -> DataFrame:
    """One row per session in the table ``name``."""
    return read_parts(spark, name).select(*KEY_COLUMNS, F.inline("sessions"))


def _gaps(sessions: str, last_seen: str, present: Column, limit: str) -> Column:
    """Gaps between sessions, and the one from the last sighting to the present if it is too long."""
    between = F.expr(f"transform(slice({sessions}, 2, size({sessions})), (s, i) -> struct({sessions}[i].session_end AS last_seen, s.session_start AS back_at))")
    still = F.col(last_seen) + F.expr(f"INTERVAL {limit}") < present
    open_ = F.array(F.struct(F.col(last_seen).alias("last_seen"), F.lit(None).cast("timestamp").alias("back_at")))
    none = F.array().cast("array<struct<last_seen:timestamp,back_at:timestamp>>")
    return F.coalesce(F.concat(between, F.when(still, open_).otherwise(none)), none)


def log_off_market(spark: SparkSession, source: str, name: str, root: str, limit: str = "30 DAYS", max_files_per_trigger: int | None = None) -> DataFrame:
    """Report homes that left the market, and that came back, with every batch of messages; return the whole log.

    A home is off the market while it hasn't been seen for more than ``limit``, counted to the newest
    message so far.  Each batch logs what it changes under ``root/log``: a gap that became too long, also
    of a home it doesn't mention, is ``sent``; one that it ends or disproves is ``withdrawn`` as it was
    sent, and what is left of it is sent anew.  Sessions are kept in the table ``name``.
    """

    def report(homes: DataFrame, number: int) -> None:
        state = read_parts(spark, name)
        earlier = F.when(F.col("batch") == number, F.col("last_seen_before")).otherwise(F.col("last_seen"))
        present_before = state.agg(F.max(earlier)).first()[0]
        present = max(filter(None, [present_before, homes.agg(F.max("last_seen")).first()[0]]), default=None)
        # Homes without a message in this batch whose last sighting is now too long ago, but wasn't before.
        passed = F.col("last_seen") + F.expr(f"INTERVAL {limit}") < F.lit(present)
        if present_before is not None:
            passed = passed & (F.col("last_seen") + F.expr(f"INTERVAL {limit}") >= F.lit(present_before))
        quiet = state.filter(passed).join(homes.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")
        gone = quiet.select(F.lit("sent").alias("action"), *KEY_COLUMNS, "last_seen", F.lit(None).cast("timestamp").alias("back_at"))
        now = _gaps("sessions", "last_seen", F.lit(present).cast("timestamp"), limit)
        before = _gaps("before", "last_seen_before", F.lit(present_before).cast("timestamp"), limit)
        both = homes.select(*KEY_COLUMNS, now.alias("now"), before.alias("then"))
        changes = [both.select(F.lit(action).alias("action"), *KEY_COLUMNS, F.inline(F.array_except(a, b))) for action, a, b in [("sent", "now", "then"), ("withdrawn", "then", "now")]]
        log = gone.unionByName(changes[0]).unionByName(changes[1])
        log.select(F.lit(number).alias("batch"), "action", *GAP_COLUMNS).write.mode("overwrite").parquet(f"{root}/log/batch_id={number}")

    _follow(spark, source, name, root, limit, report, max_files_per_trigger)
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log").drop("batch_id")


def standing_gaps(log: DataFrame) -> DataFrame:
    """Gaps that were sent and not withdrawn since, one per home and last sighting before it."""
    last = F.max_by(F.struct("action", "back_at"), F.struct("batch", F.col("action") == "sent")).alias("l")
    standing = log.groupBy(*KEY_COLUMNS, "last_seen").agg(last).filter("l.action = 'sent'")
    return standing.select(*KEY_COLUMNS, "last_seen", "l.back_at")
