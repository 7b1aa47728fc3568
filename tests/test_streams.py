import datetime as dt
import json

from pyspark.sql import functions as F

from estatemill.operators.extract import select_sections
from estatemill.plans import ingest
from estatemill.schema import ENVELOPE_SCHEMA, SECTIONS, TABLE_FIELDS, WIRE_FIELDS
from estatemill.sources.tables import fresh_dir, read_table
from estatemill.streaming import jobs, pages, publish
from estatemill.streaming.alerts import log_price_alerts, standing_alerts


def _crawl_per_file(spark, data_dir):
    """The captured pages with each crawl in a file of its own, so that each makes a micro-batch."""
    pages, folder = read_table(spark, data_dir, "crawl_pages"), fresh_dir(spark, "pages")
    crawls = sorted(r.crawl_id for r in pages.select("crawl_id").distinct().collect())
    for crawl in reversed(crawls):
        pages.filter(F.col("crawl_id") == crawl).coalesce(1).write.mode("append").parquet(folder)
    return folder, len(crawls)


def _rows(df):
    return sorted(df.select(F.to_json(F.struct(*[c for c in df.columns]), {"ignoreNullFields": "false"}).alias("j")).toPandas()["j"])


def test_every_batch_publishes_its_listings(spark, sf001):
    folder, crawls = _crawl_per_file(spark, sf001)
    assert crawls > 1
    root = fresh_dir(spark, "page-topic")
    runs, labels = read_table(spark, sf001, "crawl_runs"), read_table(spark, sf001, "field_labels")
    topic = publish.publish_page_stream(spark, folder, runs, labels, root, max_files_per_trigger=1)
    sent = spark.read.parquet(topic)
    assert sent.select("batch_id").distinct().count() == crawls
    listings = ingest.ingest_crawl_pages(spark, sf001)
    want = sorted(json.dumps(r.asDict(), sort_keys=True) for r in listings.select(*WIRE_FIELDS).collect())
    messages = sent.collect()
    assert sorted(json.dumps(json.loads(bytes(r.value)), sort_keys=True) for r in messages) == want
    assert len({(r.partition, r.offset) for r in messages}) == len(messages)
    # A further run finds nothing new.
    publish.publish_page_stream(spark, folder, runs, labels, root)
    assert spark.read.parquet(topic).count() == len(messages)


def test_counts_can_be_read_while_pages_arrive_in_any_order(spark, sf001):
    captured, folder = read_table(spark, sf001, "crawl_pages"), fresh_dir(spark, "pages")
    runs, labels = read_table(spark, sf001, "crawl_runs"), read_table(spark, sf001, "field_labels")
    root, checkpoint = fresh_dir(spark, "page-store"), fresh_dir(spark, "checkpoint")
    assert pages.counts_so_far(spark, root).count() == 0
    seen = []
    for kind in ("search", "detail"):  # cards come before the pages they link to
        captured.filter(F.col("kind") == kind).coalesce(1).write.mode("append").parquet(folder)
        listings = pages.stream_ingest_pages(spark, folder, runs, labels, root, checkpoint)
        seen.append(sorted(map(tuple, pages.counts_so_far(spark, root).collect())))
    assert sum(c[2] for c in seen[0]) == 0 < sum(c[1] for c in seen[0])
    assert seen[1] == sorted(map(tuple, ingest.ingest_metrics(spark, sf001).collect()))
    assert listings.count() == sum(c[2] for c in seen[1])


def test_daily_load_leaves_the_newest_rows_in_the_named_table(spark, sf001):
    stored = read_table(spark, sf001, "properties_current")
    runs, labels = read_table(spark, sf001, "crawl_runs"), read_table(spark, sf001, "field_labels")
    table = ingest.build_property_table(ingest.ingest_crawl_pages(spark, sf001)).withColumnRenamed("fetched_at", "timestamp")
    columns = [*TABLE_FIELDS, "timestamp"]
    newest = {}
    for source in [stored, table]:  # a listing beats a stored row of the same time
        for r in source.select(*columns).collect():
            old = newest.get((r.APN, r.county))
            if old is None or r.timestamp >= old.timestamp:
                newest[r.APN, r.county] = r
    want = _rows(spark.createDataFrame(list(newest.values()), stored.select(*columns).schema))
    folder, _ = _crawl_per_file(spark, sf001)
    root = fresh_dir(spark, "daily-load")
    for _ in range(2):  # the second run changes nothing
        publish.load_pages_into_table(spark, folder, runs, labels, stored, "listings.daily_test", root, max_files_per_trigger=1)
        assert _rows(spark.table("listings.daily_test").select(*columns)) == want


def _publish(spark, topic, part, prices):
    """Messages of one home, made up for the test: (offset, hour, price)."""
    rows = [
        (None, json.dumps({"APN": "1", "county": "C", "price": p}).encode(), "property_listings", 0, offset, dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc))
        for offset, hour, p in prices
    ]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{topic}/part={part}")


def test_late_message_withdraws_an_alert(spark):
    topic, root = fresh_dir(spark, "topic"), fresh_dir(spark, "alerts")
    _publish(spark, topic, 1, [(1, 1, "100"), (2, 5, "200"), (3, 6, "300")])
    first = {(r.batch, r.action, r.offset, r.old_price, r.new_price) for r in log_price_alerts(spark, topic, root).collect()}
    assert first == {(1, "sent", 2, 100, 200), (1, "sent", 3, 200, 300)}
    _publish(spark, topic, 2, [(3, 6, "300"), (4, 3, "150")])  # one repeated, one late
    log = log_price_alerts(spark, topic, root)
    second = {(r.batch, r.action, r.offset, r.old_price, r.new_price) for r in log.collect()} - first
    assert second == {(2, "withdrawn", 2, 100, 200), (2, "sent", 2, 150, 200), (2, "sent", 4, 100, 150)}
    assert {(r.offset, r.old_price) for r in standing_alerts(log).collect()} == {(2, 150), (3, 200), (4, 100)}


def test_page_health_counts_what_pages_hold(spark, data_root):
    data_dir = f"{data_root}/odd"
    pages = read_table(spark, data_dir, "crawl_pages")
    parts = {(r.crawl_id, r.url, r.fetched_at): r for r in select_sections(pages).collect()}
    want, seen = {}, set()
    for r in pages.filter("kind IN ('search', 'detail')").collect():
        key = (r.crawl_id, r.url, r.fetched_at)
        if key in seen:
            continue
        seen.add(key)
        needed = ["results"] if r.kind == "search" else SECTIONS
        if r.html is None:
            state = "no_html"
        else:
            found = sum(parts[key][s] is not None for s in needed)
            state = "usable" if found == len(needed) else "incomplete" if found else "blocked"
        counts = want.setdefault(r.crawl_id, dict.fromkeys(["pages", "usable", "incomplete", "blocked", "no_html"], 0))
        counts[state] += 1
        counts["pages"] += 1
    got = {r.crawl_id: r.asDict() for r in jobs.stream_page_health(spark, data_dir).collect()}
    assert {c: {k: v for k, v in row.items() if k != "crawl_id"} for c, row in got.items()} == want
