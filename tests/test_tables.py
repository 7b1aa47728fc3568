import datetime as dt

from estatemill.operators.upsert import upsert_properties
from estatemill.plans import properties as P
from estatemill.plans.reports import top_priced_of
from estatemill.schema import PROPERTY_SCHEMA, TABLE_COLUMNS

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def row(apn, county, price, days, partition=0, offset=0, contact="a@b.example"):
    values = {c: None for c in TABLE_COLUMNS}
    values.update(
        APN=apn, county=county, price=price, listing_agent_contact=contact,
        timestamp=T0 + dt.timedelta(days=days), partition=partition, offset=offset,
    )
    return tuple(values[c] for c in TABLE_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, PROPERTY_SCHEMA)


def test_upsert_cases(spark):
    current = frame(spark, [row("1", "A", 100, 10, offset=1), row("2", "A", 5, 0, offset=2)])
    updates = frame(
        spark,
        [
            row("1", "A", 90, 5, offset=10),
            row("2", "A", 6, 1, offset=11, contact=""),
            row("2", "A", 6, 1, offset=11, contact=""),
            row("2", "B", 7, 1, offset=12),
            row("3", "A", 8, 2, partition=0, offset=13),
            row("3", "A", 9, 2, partition=1, offset=3),
        ],
    )
    got = {(r["APN"], r["county"]): r for r in upsert_properties(current, updates).collect()}
    assert got[("1", "A")]["price"] == 100
    assert got[("2", "A")]["listing_agent_contact"] == ""
    assert got[("2", "B")]["price"] == 7
    assert got[("3", "A")]["price"] == 9
    again = upsert_properties(upsert_properties(current, updates), updates)
    assert sorted(again.collect()) == sorted(upsert_properties(current, updates).collect())


def test_top_priced_keeps_ties(spark):
    rows = [row(str(i), "A", p, 0, offset=i) for i, p in enumerate([9, 8, 7, 6, 5, 5, 4])]
    got = top_priced_of(frame(spark, rows), spread=3).collect()
    assert sorted(r["price"] for r in got) == [5, 5, 6, 7, 8, 9]


def test_rebuild_is_latest_of_topic(spark, sf001):
    rebuilt = P.rebuild_property_table(spark, sf001)
    assert rebuilt.count() == rebuilt.dropDuplicates(["APN", "county"]).count()
    assert rebuilt.count() == P.accepted_typed(spark, sf001).select("APN", "county").distinct().count()
