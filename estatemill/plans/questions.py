"""Asking a language model every question only once, across pages, crawls and interrupted runs.

Two requests ask the same if their prompts are equal: the same section with the same HTML.  Every reply is
stored under a digest of its prompt before anything uses it, and later requests take it from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.operators.model import run_extraction_model
from estatemill.sources.tables import stored

REQUEST_KEY = ["crawl_id", "url", "fetched_at", "section"]
STORE_SCHEMA = "question string, run int, crawl_id bigint, url string, fetched_at timestamp, section string, attempt int, replied_at timestamp, reply string, error string"


def stored_replies(spark: SparkSession, store: str) -> DataFrame:
    """Everything the model was asked so far, one row per attempt; the store is created if absent."""
    spark.createDataFrame([], STORE_SCHEMA).write.mode("append").parquet(store)
    return spark.read.schema(STORE_SCHEMA).parquet(store)


def ask_once(
    requests: DataFrame, store: str, client_factory: Callable[[], Callable[[str], str]], run: int, max_attempts: int = 3, questions_at_once: int = 10_000
) -> DataFrame:
    """Ask the questions that have no stored reply, and return every request with its reply.

    ``requests`` come from :func:`estatemill.operators.model.build_extraction_requests`.  One row per
    request: its key, ``asked_in`` (the run that asked), ``called`` (whether the model was asked on behalf
    of this request) and ``reply``.  A question whose call failed has no reply and is asked again by the
    next run.  Replies are stored after every ``questions_at_once`` questions, so a run that stops half way loses no
    more than those; numbers of runs must rise.  A task that is lost and repeated asks its questions again.
    """
    spark = requests.sparkSession
    # Written once, since cutting the sections out of the pages is the costly part.
    asked = stored(requests.select(*REQUEST_KEY, F.sha2("prompt", 256).alias("question"), "prompt"), "questions")
    answered = stored_replies(spark, store).filter("reply IS NOT NULL").select("question").distinct()
    first = asked.groupBy("question").agg(F.min(F.struct(*REQUEST_KEY)).alias("r")).join(answered, "question", "left_anti")
    new = stored(first.select("question", "r.*"), "new-questions")
    slices = -(-new.count() // questions_at_once)
    for i in range(slices):
        part = new.filter(F.pmod(F.xxhash64("question"), F.lit(slices)) == i)
        prompts = asked.join(part.select("question", *REQUEST_KEY), ["question", *REQUEST_KEY])
        replies = stored(run_extraction_model(prompts, client_factory, max_attempts), "model-replies")
        named = replies.join(part, REQUEST_KEY).withColumn("run", F.lit(run))
        named.select(*spark.createDataFrame([], STORE_SCHEMA).columns).write.mode("append").parquet(store)

    good = spark.read.schema(STORE_SCHEMA).parquet(store).filter("reply IS NOT NULL")
    reply = good.groupBy("question").agg(F.min_by(F.struct("run", "reply", F.struct(*REQUEST_KEY).alias("asker")), F.struct("run", "replied_at", *REQUEST_KEY)).alias("a"))
    out = asked.select(*REQUEST_KEY, "question").join(reply, "question", "left")
    called = F.coalesce(F.struct(*REQUEST_KEY) == F.col("a.asker"), F.lit(False))
    return out.select(*REQUEST_KEY, F.col("a.run").alias("asked_in"), called.alias("called"), "a.reply")
