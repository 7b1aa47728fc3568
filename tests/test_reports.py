import math

from pyspark.sql import functions as F

from estatemill.plans import clusters, ingest, properties, reports
from estatemill.streaming import jobs as streams


def union_find_clusters(rows):
    """Connected components of rows sharing a link or a photo URL, by plain union-find."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for r in rows:
        rid = f"{r['APN']}|{r['county']}"
        parent.setdefault(rid, rid)
        tokens = ([("l", r["link"])] if r["link"] else []) + [("p", p) for p in (r["photos"] or []) if p]
        for t in tokens:
            if t in owner:
                union(rid, owner[t])
            else:
                owner[t] = rid
    out = {}
    for rid in parent:
        out[rid] = find(rid)
    sizes = {}
    for root in out.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {rid: (root, sizes[root]) for rid, root in out.items()}


def test_identity_clusters_match_union_find(spark, data_root):
    for scale in ["sf0.001", "odd"]:
        d = f"{data_root}/{scale}"
        table = properties.table_after_load(spark, d).collect()
        want = union_find_clusters(table)
        got = {
            f"{r['APN']}|{r['county']}": (r["cluster"], r["size"])
            for r in clusters.property_identity_clusters(spark, d).collect()
        }
        assert got == want


def test_identity_clusters_follow_a_long_chain(spark):
    # Made-up rows: 40 homes chained by one shared photo each, the smallest key at one end,
    # plus rows with no link, empty or NULL photos and one shared link.
    schema = "APN string, county string, link string, photos array<string>"
    rows = [(f"{i:03d}", "C", None, [f"p{i}", f"p{i + 1}"]) for i in range(40)]
    rows += [
        ("500", "C", None, None),
        ("501", "C", "", ["", None]),
        ("502", "D", "/home/1", []),
        ("503", "D", "/home/1", ["p39"]),
    ]
    table = spark.createDataFrame(rows, schema)
    want = union_find_clusters([r.asDict() for r in table.collect()])
    got = {
        f"{r['APN']}|{r['county']}": (r["cluster"], r["size"])
        for r in clusters.identity_clusters_of(table).collect()
    }
    assert got == want
    assert want["039|C"] == ("000|C", 42)


def test_approximations_within_promised_error(spark, sf01):
    messages = properties.accepted_typed(spark, sf01)
    exact = {r["county"]: r["n"] for r in messages.groupBy("county").agg(F.countDistinct("APN").alias("n")).collect()}
    for r in reports.approx_distinct_homes_per_county(spark, sf01).collect():
        assert abs(r["homes_estimate"] - exact[r["county"]]) <= 0.05 * exact[r["county"]]

    table = properties.table_after_load(spark, sf01)
    prices = {}
    for r in table.filter(F.col("price").isNotNull()).select("county", "price").collect():
        prices.setdefault(r["county"], []).append(r["price"])
    for r in reports.approx_price_quantiles_per_county(spark, sf01).collect():
        values = sorted(prices[r["county"]])
        n = len(values)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_frequent_homes_and_sample(spark, sf01):
    messages = properties.accepted_typed(spark, sf01)
    n = messages.count()
    counts = {(r["APN"], r["county"]): r["c"] for r in messages.groupBy("APN", "county").agg(F.count("*").alias("c")).collect()}
    got = {(r["APN"], r["county"]): r["share_estimate"] for r in reports.frequent_homes(spark, sf01).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got and abs(got[key] - c / n) <= 0.001
        if c < 0.009 * n:
            assert key not in got

    table = properties.table_after_load(spark, sf01)
    sample = reports.sample_rows(table, 0.01, seed=7)
    again = reports.sample_rows(table, 0.01, seed=7)
    assert sorted(map(str, sample.collect())) == sorted(map(str, again.collect()))
    sizes = {r["county"]: r["c"] for r in table.groupBy("county").agg(F.count("*").alias("c")).collect()}

    def outside(k, size):
        return abs(k - 0.01 * size) > 3 * math.sqrt(0.01 * 0.99 * size) + 1

    # Each row is an independent 1% draw, so a county falls outside the 3-sigma band only
    # rarely; over many seeds the share of such (seed, county) cases must stay small.
    misses, checks = 0, 0
    for seed in range(20):
        drawn = reports.sample_rows(table, 0.01, seed=seed)
        picked = {r["county"]: r["c"] for r in drawn.groupBy("county").agg(F.count("*").alias("c")).collect()}
        for county, size in sizes.items():
            checks += 1
            misses += outside(picked.get(county, 0), size)
    assert misses <= 0.02 * checks
    assert not outside(sample.count(), table.count())


def test_streamed_page_ingestion_equals_batch(spark, sf001):
    batch = ingest.ingest_crawl_pages(spark, sf001)
    streamed = streams.stream_ingest_pages(spark, sf001)
    key = lambda df: sorted(map(str, df.select(*batch.columns).collect()))
    assert key(streamed) == key(batch)
