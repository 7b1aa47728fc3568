import datetime as dt
import math

import pytest

from estatemill.plans import market
from estatemill.plans.market_sql import MARKET_SQL
from tests.oracle import duck, duck_rows, spark_rows

JOBS = {
    "agent_contact_changes": market.agent_contact_changes,
    "listing_lifetime_per_county": market.listing_lifetime_per_county,
    "price_per_sqft_by_style": market.price_per_sqft_by_style,
    "agent_price_reductions": market.agent_price_reductions,
    "days_to_first_price_cut": market.days_to_first_price_cut,
}


@pytest.mark.parametrize("name", sorted(MARKET_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    cols, expected = duck(data_dir, MARKET_SQL[name])
    got = JOBS[name](spark, data_dir)
    assert got.columns == cols
    assert spark_rows(got, cols) == duck_rows(expected)


def _ts(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


MSG_SCHEMA = (
    "APN string, county string, listing_agent_name string, listing_agent_contact string, "
    "timestamp timestamp, partition int, offset bigint"
)


def test_agent_contact_changes_counts_pairs_of_the_same_agent(spark):
    rows = [
        # Home 1: agent A with contacts x, x, y, then agent B, then A again with y.
        ("1", "C", "A", "x", _ts(1), 0, 1),
        ("1", "C", "A", "x", _ts(1, 5), 0, 2),
        ("1", "C", "A", "y", _ts(2), 0, 3),
        ("1", "C", "B", "z", _ts(3), 0, 4),
        ("1", "C", "A", "y", _ts(4), 0, 5),
        # Home 2: agent A, contact empty then set (a change), equal timestamps ordered by offset.
        ("2", "C", "A", "", _ts(1), 1, 7),
        ("2", "C", "A", "x", _ts(1), 1, 8),
        # Home 3: no agent at all.
        ("3", "C", "", "x", _ts(1), 0, 9),
        ("3", "C", None, "x", _ts(2), 0, 10),
    ]
    got = market.agent_contact_changes_of(spark.createDataFrame(rows, MSG_SCHEMA))
    out = {r["listing_agent_name"]: r.asDict() for r in got.collect()}
    assert set(out) == {"A", "B"}
    assert (out["A"]["homes"], out["A"]["version_pairs"], out["A"]["contact_changes"]) == (2, 3, 2)
    assert math.isclose(out["A"]["change_rate"], 2 / 3)
    assert (out["B"]["homes"], out["B"]["version_pairs"], out["B"]["change_rate"]) == (1, 0, None)


def test_listing_lifetime_bands(spark):
    rows = [
        ("1", "C", None, None, _ts(1), 0, 1),
        ("1", "C", None, None, _ts(1, 23), 0, 2),
        ("2", "C", None, None, _ts(1), 0, 3),
        ("2", "C", None, None, _ts(9), 0, 4),
        ("2", "C", None, None, _ts(9), 0, 4),
        ("3", "D", None, None, _ts(1), 0, 5),
        ("3", "D", None, None, dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc), 0, 6),
    ]
    got = market.listing_lifetime_of(spark.createDataFrame(rows, MSG_SCHEMA))
    out = {r["county"]: r.asDict() for r in got.collect()}
    assert out["C"] == {
        "county": "C", "homes": 2, "avg_days": 4.0, "max_days": 8,
        "same_day": 1, "within_week": 0, "within_month": 1, "within_quarter": 0, "longer": 0,
    }
    assert (out["D"]["max_days"], out["D"]["longer"]) == (153, 1)


def test_price_per_sqft_flags_a_mistyped_area(spark):
    schema = "county string, style string, price int, finished_sqft int"
    rows = [
        ("C", "Ranch", 300000, 1500),
        ("C", "Ranch", 320000, 1600),
        ("C", "Ranch", 310000, 1550),
        ("C", "Ranch", 305000, 1525),
        ("C", "Ranch", 300000, 15),  # area typed without its last digits
        ("C", "Ranch", None, 1500),
        ("C", "Ranch", 300000, 0),
        ("C", "", 300000, 1500),
        ("C", "Condo", 200000, 1000),
    ]
    got = market.price_per_sqft_by_style_of(spark.createDataFrame(rows, schema))
    out = {(r["county"], r["style"]): r.asDict() for r in got.collect()}
    assert set(out) == {("C", "Ranch"), ("C", "Condo")}
    ranch = out[("C", "Ranch")]
    assert (ranch["homes"], ranch["suspect_areas"], ranch["max_price_per_sqft"]) == (5, 1, 20000.0)
    assert math.isclose(ranch["min_price_per_sqft"], 200.0)
    condo = out[("C", "Condo")]
    assert (condo["homes"], condo["suspect_areas"]) == (1, 0)
    assert math.isclose(condo["geo_mean_price_per_sqft"], 200.0)


def test_agent_price_reductions_credit_the_agent_of_the_cut(spark):
    schema = "APN string, county string, listing_agent_name string, price int, timestamp timestamp, partition int, offset bigint"
    rows = [
        # Home 1: 100 -> (no price) -> 80 under A, a 20% cut; then a rise to 90 under B.
        ("1", "C", "A", 100, _ts(1), 0, 1),
        ("1", "C", "A", None, _ts(2), 0, 2),
        ("1", "C", "A", 80, _ts(3), 0, 3),
        ("1", "C", "B", 90, _ts(4), 0, 4),
        # Home 2: B cuts 90 -> 45 (50%) at an equal timestamp, ordered by offset.
        ("2", "C", "B", 90, _ts(1), 0, 5),
        ("2", "C", "B", 45, _ts(1), 0, 6),
        # Home 3: a cut from a zero price has no percentage.
        ("3", "C", "A", 0, _ts(1), 0, 7),
        ("3", "C", "A", -1, _ts(2), 0, 8),
        # Home 4: no agent named.
        ("4", "C", "", 100, _ts(1), 0, 9),
        ("4", "C", None, 50, _ts(2), 0, 10),
    ]
    got = market.agent_price_reductions_of(spark.createDataFrame(rows, schema))
    out = {r["listing_agent_name"]: r.asDict() for r in got.collect()}
    assert set(out) == {"A", "B"}
    a, b = out["A"], out["B"]
    assert (a["homes"], a["homes_with_cut"], a["cuts"], a["share_with_cut"]) == (2, 2, 2, 1.0)
    assert math.isclose(a["avg_cut_pct"], 20.0) and math.isclose(a["max_cut_pct"], 20.0)
    assert (b["homes"], b["homes_with_cut"], b["cuts"], b["share_with_cut"]) == (2, 1, 1, 0.5)
    assert math.isclose(b["avg_cut_pct"], 50.0)


def test_days_to_first_price_cut_counts_from_the_first_sighting(spark):
    schema = "APN string, county string, price int, timestamp timestamp, partition int, offset bigint"
    rows = [
        # Home 1: seen day 1 at 100, no price on day 2, rise to 120 on day 3, first cut on day 5
        # (late in the day: whole days count), a second cut on day 9.
        ("1", "C", 100, _ts(1, 6), 0, 1),
        ("1", "C", None, _ts(2), 0, 2),
        ("1", "C", 120, _ts(3), 0, 3),
        ("1", "C", 110, _ts(5, 23), 0, 4),
        ("1", "C", 90, _ts(9), 0, 5),
        # Home 2: a cut at the same timestamp as the first sighting, ordered by offset.
        ("2", "C", 90, _ts(4), 1, 6),
        ("2", "C", 45, _ts(4), 1, 7),
        # Home 3: never cut, only repeated prices.
        ("3", "C", 70, _ts(1), 0, 8),
        ("3", "C", 70, _ts(8), 0, 9),
        # Home 4 in another county: only NULL prices.
        ("4", "D", None, _ts(1), 0, 10),
        ("4", "D", None, _ts(2), 0, 11),
    ]
    got = market.days_to_first_price_cut_of(spark.createDataFrame(rows, schema))
    out = {r["county"]: r.asDict() for r in got.collect()}
    c, d = out["C"], out["D"]
    assert (c["homes"], c["homes_with_cut"], c["min_days_to_cut"], c["max_days_to_cut"]) == (3, 2, 0, 4)
    assert math.isclose(c["share_with_cut"], 2 / 3) and math.isclose(c["avg_days_to_cut"], 2.0)
    assert (d["homes"], d["homes_with_cut"], d["share_with_cut"], d["avg_days_to_cut"]) == (1, 0, 0.0, None)
