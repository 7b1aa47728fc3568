import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from estatemill.operators.messages import parse_listings
from estatemill.plans import staging
from estatemill.schema import WIRE_FIELDS
from estatemill.functions.casting import type_listing
from estatemill.sources.pages import MANIFEST_SCHEMA, read_page_files, read_pages
from estatemill.sources.tables import fresh_dir


def test_page_files_with_manifest(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    with open(os.path.join(folder, "a.html"), "w", encoding="utf-8") as f:
        f.write("<html>\n<body><p>one</p>\n</body></html>")
    when = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    path = spark.read.text(folder, wholetext=True).select(F.input_file_name()).first()[0]
    manifest = spark.createDataFrame(
        [(path, 1, "detail", "https://h.example/home/1", when), (path + ".missing", 1, "detail", "u2", when)],
        MANIFEST_SCHEMA,
    )
    rows = {r["url"]: r for r in read_page_files(spark, folder, manifest).collect()}
    assert rows["https://h.example/home/1"]["html"].count("\n") == 2
    assert rows["u2"]["html"] is None


def test_batch_and_stream_page_reads_agree(spark, sf001):
    path = f"{sf001}/crawl_pages.parquet"
    batch = read_pages(spark, path, kind="search")
    out = fresh_dir(spark, "pages-stream")
    q = (
        read_pages(spark, path, kind="search", streaming=True)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", fresh_dir(spark, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    streamed = spark.read.parquet(out)
    key = lambda df: sorted(map(tuple, df.select("crawl_id", "url", "fetched_at", "html").collect()))
    assert key(streamed) == key(batch)


def test_exact_halves(spark):
    df = spark.createDataFrame([("4.5", "1.5", "3")], "baths string, stories string, price string")
    for c in ["beds", "hoa_fee", "finished_sqft", "unfinished_sqft", "total_sqft", "year_built", "year_renovated", "buyers_agent_fee"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    row = type_listing(df, exact_halves=True).first()
    assert str(row["baths"]) == "4.5" and str(row["stories"]) == "1.5" and row["price"] == 3
    assert type_listing(df).first()["baths"] == 4


def test_published_envelopes_hold_every_listing(spark, sf001):
    listings = staging.clean_listings(spark, sf001)
    published = staging.publish_listings(spark, sf001)
    assert published.select("partition", "offset").distinct().count() == listings.count() == published.count()
    read = parse_listings(published).select("timestamp", *WIRE_FIELDS)
    sent = listings.select("fetched_at", *WIRE_FIELDS)
    assert read.exceptAll(sent).count() == sent.exceptAll(read).count() == 0
