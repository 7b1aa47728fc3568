"""Exact duplicates against a plain grouping of whole texts."""

import os
from collections import defaultdict

import duckdb

from estatemill.llm import exact_dedup
from estatemill.llm.exact_dedup_sql import EXACT_DUPLICATES_SQL

SCHEMA = "doc_id long, text string, digest string, shared string, row string"


def test_groups_equal_a_plain_grouping(spark):
    long_start = "same beginning " * 40
    texts = ["a", "b", "a", None, "", "", long_start + "x", long_start + "y", long_start + "x", "é", "é", "A", "a ", "only one of this length"]
    rows = [(i, t, "d", "s", "r") for i, t in enumerate(texts)]
    rows += [(None, "a", None, None, None), (7, "again", "d", "s", "r"), (7, "again", "d", "s", "r"), (None, "nobody", "d", "s", "r"), (None, "nobody", "d", "s", "r")]
    rows += [(100 + i, "copied often " * 300_000 if i < 3 else "copied often", "d", "s", "r") for i in range(60)]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), carry=["text", "shared"]).collect()

    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    want = sorted((str(i), str(max((x for x in ids if x is not None), default=None)), len(ids), t) for t, ids in groups.items() for i in ids)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text or "") for r in found) == want
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) == len({r.text or "" for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_an_empty_table_has_no_duplicates(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_documents_equal_the_reference_sql(spark, sf01):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(sf01, 'documents.parquet')}')")
    want = con.sql(EXACT_DUPLICATES_SQL)
    found = exact_dedup.exact_duplicate_documents(spark, sf01).select(*want.columns)
    assert sorted(map(tuple, found.collect())) == sorted(want.fetchall())
