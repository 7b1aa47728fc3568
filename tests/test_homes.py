import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from estatemill.plans import clusters, homes, market, properties, recovery
from estatemill.plans.homes_sql import HOMES_SQL
from estatemill.schema import ENVELOPE_SCHEMA, PROPERTY_SCHEMA, TABLE_COLUMNS
from estatemill.sources.tables import fresh_dir
from tests.oracle import duck, duck_rows, spark_rows

JOBS = {
    "last_known_property_values": homes.last_known_property_values,
    "county_price_index": market.county_price_index,
    "replay_rejected_messages": recovery.replay_rejected_messages,
}


@pytest.mark.parametrize("name", sorted(HOMES_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    cols, expected = duck(data_dir, HOMES_SQL[name])
    got = JOBS[name](spark, data_dir)
    assert got.columns == cols
    assert spark_rows(got, cols) == duck_rows(expected)


def _homes(spark, rows):
    """Property rows made up for a test: the given columns, an hour of the day as timestamp, the rest NULL."""
    full = []
    for i, r in enumerate(rows):
        r = {"county": "C", "partition": 0, "offset": i, **r, "timestamp": dt.datetime(2026, 3, 1, r.get("timestamp", 0), tzinfo=dt.timezone.utc)}
        full.append(tuple(r.get(c) for c in TABLE_COLUMNS))
    return spark.createDataFrame(full, PROPERTY_SCHEMA)


def test_consolidated_homes_match_a_plain_version(spark, data_root):
    table = properties.table_after_load(spark, f"{data_root}/odd")
    groups = {}
    of = {(r.APN, r.county): r.cluster for r in clusters.identity_clusters_of(table).collect()}
    for r in table.collect():
        groups.setdefault(of[r.APN, r.county], []).append(r)
    want = set()
    for rows in groups.values():
        rows.sort(key=lambda r: (r.APN.encode(), r.county.encode()))
        rows.sort(key=lambda r: (r.timestamp, r.partition, r.offset), reverse=True)
        real = [r for r in rows if r.APN.isascii() and r.APN.isdigit()]
        named = ([r for r in real if r.county != "Fake County"] + real + rows)[0]
        want.add((named.APN, named.county, rows[0].address, rows[0].price, rows[0].offset, len(rows)))
    got = homes.consolidated(table).collect()
    assert {(r.APN, r.county, r.address, r.price, r.offset, r.merged) for r in got} == want and len(got) == len(groups)


def test_consolidated_key_and_values_may_come_from_different_rows(spark):
    rows = [
        {"APN": "12", "link": "x", "price": 1, "timestamp": 1},
        {"APN": "gen-a", "county": "Fake County", "link": "x", "price": None, "timestamp": 3},
        {"APN": "34", "county": "Fake County", "link": "x", "price": 2, "timestamp": 2},
    ]
    (home,) = homes.consolidated(_homes(spark, rows)).collect()
    assert (home.APN, home.county, home.price, home.offset, home.merged) == ("12", "C", None, 1, 3)


def test_comparables_match_brute_force(spark):
    rng = random.Random(5)
    rows = [
        {"APN": str(i), "county": rng.choice("AAB"), "beds": rng.choice([2, 3, 3, None]), "price": rng.choice([0, None, 100, 200]),
         "finished_sqft": rng.choice([None, 0, 900, 900, 900, *range(1000, 1040)])}
        for i in range(400)
    ]
    usable = [r for r in rows if r["beds"] is not None and (r["finished_sqft"] or 0) >= 1]
    want = set()
    for h in usable:
        others = [o for o in usable if o is not h and o["price"] and (o["county"], o["beds"]) == (h["county"], h["beds"])]
        others.sort(key=lambda o: (abs(o["finished_sqft"] - h["finished_sqft"]), o["APN"]))
        want |= {(h["APN"], h["county"], i + 1, o["APN"], o["price"], o["finished_sqft"]) for i, o in enumerate(others[:5])}
    got = [tuple(r) for r in homes.comparables_of(_homes(spark, rows)).collect()]
    assert len(got) == len(want) and set(got) == want


def _estimates(spark, rows):
    return {r.APN: r.estimate for r in homes.price_estimates_of(_homes(spark, rows)).collect()}


def test_estimates_ignore_own_price_and_that_of_the_same_link(spark):
    rows = [{"APN": str(i), "link": f"l{i // 2}", "price": 100_000 + 7_000 * i, "finished_sqft": 800 + 90 * i if i % 3 else None} for i in range(12)]
    before = _estimates(spark, rows)
    rows[4]["price"], rows[5]["price"] = 9, 2_000_000_000
    after = _estimates(spark, rows)
    assert before["4"] == after["4"] and before["5"] == after["5"]
    assert before["0"] != after["0"]


def test_estimates_exist_wherever_another_home_is_priced(spark):
    assert _estimates(spark, [{"APN": "1", "price": 5}, {"APN": "2", "price": 0}]) == {"1": None, "2": pytest.approx(5, rel=1e-5)}
    rows = [{"APN": "1", "price": 5, "finished_sqft": 2_000_000_000}, {"APN": "2", "price": None, "finished_sqft": 1}, {"APN": "3", "price": 7, "finished_sqft": -4}]
    assert all(e > 0 and math.isfinite(e) for e in _estimates(spark, rows).values())


def test_estimates_follow_area_where_price_does_and_are_no_worse_than_the_median(spark, data_root):
    table = properties.stored_table(spark, f"{data_root}/sf0.1")
    error = F.avg(F.abs(F.ln(F.col("estimate") / F.col("price"))))
    found = homes.price_estimates_of(table).filter("price >= 1")
    median = table.filter("price >= 1").agg(F.median("price")).first()[0]
    assert found.agg(error).first()[0] <= 1.1 * found.withColumn("estimate", F.lit(median)).agg(error).first()[0]
    by_area = table.withColumn("price", F.when(F.col("finished_sqft") > 0, F.col("finished_sqft") * 200).otherwise(F.col("price")))
    close = homes.price_estimates_of(by_area).join(table.filter("finished_sqft > 0").select("APN", "county"), ["APN", "county"])
    assert close.agg(F.avg((F.abs(F.col("estimate") / F.col("price") - 1) < 0.2).cast("int"))).first()[0] >= 0.9


def test_lost_listings_match_by_key_or_link(spark):
    def at(hour):
        return dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc)

    stored = _homes(spark, [{"APN": "1", "link": "a", "timestamp": 5}, {"APN": "2", "link": "b", "timestamp": 5}, {"APN": "3", "link": "", "timestamp": 9}])
    seen = [
        ("1", "C", "z", at(5)),  # same key, equally new
        ("9", "C", "b", at(6)),  # same link, stored earlier
        ("8", "C", "", at(1)),  # empty links never match
        ("2", "C", "a", at(4)),  # older than both matches
        ("8", "C", "", at(0)),  # not the newest listing of its home
    ]
    listings = spark.createDataFrame(seen, "APN string, county string, link string, fetched_at timestamp")
    listings = listings.withColumns({"crawl_id": F.lit(1), "page_url": F.lit("p"), "card_pos": F.lit(1)})
    got = {(r.APN, r.outcome, r.fetched_at.hour, r.stored_timestamp and r.stored_timestamp.hour) for r in recovery.lost_listings_of(listings, stored).collect()}
    assert got == {("9", "outdated", 6, 5), ("8", "missing", 1, None)}


def test_replay_loads_recovered_sightings_and_keeps_the_rest_in_quarantine(spark, data_root):
    found = recovery.replay_rejected(spark, f"{data_root}/odd")
    report = found["report"].collect()
    recovered = {(r.APN, r.county) for r in report if r.source}
    keys = {(r.APN, r.county) for r in found["table"].collect()}
    before = {(r.APN, r.county) for r in properties.table_after_load(spark, f"{data_root}/odd").collect()}
    assert keys == before | recovered
    assert found["quarantine"].count() == sum(r.source is None for r in report)


def test_replay_keeps_the_text_of_malformed_messages(spark):
    data_dir, at = fresh_dir(spark, "replay-test"), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # A message made up for the test, deliberately cut off and with a byte that is no UTF-8.
    spark.createDataFrame([(None, b'{"APN": "1\xff', "property_listings", 0, 0, at)], ENVELOPE_SCHEMA).write.parquet(f"{data_dir}/listing_messages.parquet")
    _homes(spark, []).write.parquet(f"{data_dir}/properties_current.parquet")
    quarantine = recovery.replay_rejected(spark, data_dir)["quarantine"].collect()
    assert [(r.reject_reason, r.payload) for r in quarantine] == [("malformed_json", '{"APN": "1�')]
