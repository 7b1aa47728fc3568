import json

from estatemill.operators import messages as M
from estatemill.plans import properties as P
from estatemill.schema import ENVELOPE_SCHEMA, WIRE_FIELDS
from estatemill.sources.tables import fresh_dir


def reference_reason(value):
    """Reject reason of one payload, written directly with Python's strict JSON parser."""
    if value is None or len(value) == 0:
        return "empty_payload"
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "malformed_json"
    if not isinstance(obj, dict):
        return "malformed_json"
    for f in WIRE_FIELDS:
        x = obj.get(f)
        if x is None:
            continue
        if f == "photos":
            if not (isinstance(x, list) and all(isinstance(e, str) for e in x)):
                return "malformed_json"
        elif isinstance(x, bool) or not isinstance(x, (str, int, float)):
            return "malformed_json"
    if obj.get("APN") in (None, "") or obj.get("county") in (None, ""):
        return "missing_key"
    return None


def envelopes(spark, payloads):
    rows = [(None, p, "property_listings", 0, i, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_made_up_payloads(spark):
    good = {"APN": "001", "county": "X County", "price": "1", "photos": ["a"]}
    payloads = [
        json.dumps(good).encode(),
        json.dumps({**good, "price": 512000}).encode(),
        json.dumps({**good, "extra": {"a": 1}}).encode(),
        json.dumps({**good, "price": {"a": 1}}).encode(),
        json.dumps({**good, "price": True}).encode(),
        json.dumps({**good, "photos": "a,b"}).encode(),
        json.dumps({**good, "photos": []}).encode(),
        json.dumps({**good, "photos": ["a", None]}).encode(),
        json.dumps({**good, "photos": [1, 2]}).encode(),
        json.dumps({**good, "photos": None}).encode(),
        json.dumps({"apn": "1", "county": "X"}).encode(),
        json.dumps({**good, "APN": ""}).encode(),
        b"{}",
        b"null",
        b"[]",
        b"{bad",
        json.dumps(good).encode()[:-3],
        b"",
        None,
        b"\xff\xfe{}",
        json.dumps({**good, "address": "Château"}).encode(),
        b'  {"APN": "1", "county": "C"}  ',
    ]
    got = M.classify_messages(envelopes(spark, payloads)).select("offset", "reject_reason").collect()
    by_offset = {r["offset"]: r["reject_reason"] for r in got}
    assert [by_offset[i] for i in range(len(payloads))] == [reference_reason(p) for p in payloads]


def test_numbers_keep_their_text(spark):
    payload = json.dumps({"APN": 30021117, "county": "C", "price": 512000}).encode()
    row = M.parse_listings(envelopes(spark, [payload])).first()
    assert row["APN"] == "30021117" and row["price"] == "512000" and row["corrupt_record"] is None


def test_topic_classification_matches_reference(spark, data_root):
    for scale in ["sf0.001", "odd"]:
        d = f"{data_root}/{scale}"
        env = M.distinct_envelopes(M.listing_envelopes(P.envelopes(spark, d)))
        got = {(r["partition"], r["offset"]): r["reject_reason"] for r in P.split_rejects(spark, d).collect()}
        want = {(r["partition"], r["offset"]): reference_reason(r["value"]) for r in env.collect()}
        assert got == want


def test_accepted_plus_rejected_is_everything(spark, sf001):
    c = P.classified(spark, sf001)
    accepted, rejected = M.split_rejects(c)
    assert accepted.count() + rejected.count() == P.counted_envelopes(spark, sf001).count()


def test_malformed_payloads_keep_their_text(spark, sf001):
    rows = M.parse_listings(envelopes(spark, [b"\xff{}", b"{bad", b"", None, b"{}"])).orderBy("offset").collect()
    assert [r["corrupt_record"] for r in rows] == ["�{}", "{bad", None, None, None]
    target = fresh_dir(spark, "quarantine")
    labels = P.split_rejects(spark, sf001, target)
    quarantine = spark.read.parquet(target)
    assert quarantine.count() == labels.filter("reject_reason IS NOT NULL").count() > 0
    assert quarantine.filter("reject_reason = 'malformed_json' AND payload IS NULL").count() == 0
