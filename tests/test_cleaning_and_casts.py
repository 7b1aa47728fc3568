import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estatemill.functions import casting as K
from estatemill.functions import cleaning as C

DASH = "—"


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first()["o"]


def test_hand_cleaning_cases(spark):
    cases = [
        (C.clean_address, "1 Elm St, Springfield, ZZ 10001", "1 Elm St Springfield ZZ 10001"),
        (C.clean_price, "$760,000", "760000"),
        (C.clean_price, "$500,000+", "500000+"),
        (C.clean_room_count, "3 beds", "3"),
        (C.clean_room_count, "4.5 baths", "4.5"),
        (C.clean_room_count, f"{DASH} beds", DASH),
        (C.clean_room_count, " 3 beds", ""),
        (C.clean_room_count, "3 beds", "3 beds"),
        (C.clean_hoa_fee, "$236 monthly", "236"),
        (C.clean_hoa_fee, "N/A", ""),
        (C.clean_hoa_fee, "n/a", ""),
        (C.clean_hoa_fee, "$1,200 monthly", "1,200"),
        (C.clean_hoa_fee, "$75/mo", "75/mo"),
        (C.clean_agent_fee, "2.5% commission", "2.5"),
        (C.clean_agent_fee, "N/A", "N/A"),
        (C.clean_area, "1,442", "1442"),
        (C.clean_area, DASH, ""),
        (C.clean_area, "1,442 sq ft", "1442 sq ft"),
        (C.clean_placeholder, "1.5", "1.5"),
        (C.clean_placeholder, "Condo/Co-op", "Condo/Co-op"),
        (C.clean_parcel_number, "001-002 03", "00100203"),
        (C.clean_parcel_number, DASH, ""),
        (C.validate_contact, "555-0100", ""),
        (C.validate_contact, "call @ noon", "call @ noon"),
        (C.fill_county, "", "Fake County"),
        (C.fill_county, " ", " "),
    ]
    for fn, raw, want in cases:
        assert one(spark, fn, raw) == want, (fn.__name__, raw)


def test_generated_parcel_number_is_stable(spark):
    df = spark.createDataFrame([("", "https://homes.example.com/home/1"), ("", None)], "apn string, link string")
    got = df.select(C.fill_parcel_number("apn", "link").alias("a")).collect()
    assert got[0]["a"] == "gen-" + __import__("hashlib").md5(b"https://homes.example.com/home/1").hexdigest()
    assert got[1]["a"] == "gen-d41d8cd98f00b204e9800998ecf8427e"


def test_compact_photos(spark):
    df = spark.createDataFrame([(["a", None, "", "a", "b"],), (None,)], "p array<string>")
    got = [r["o"] for r in df.select(C.compact_photos("p").alias("o")).collect()]
    assert got == [["a", "a", "b"], []]


def test_hand_integer_casts(spark):
    cases = {
        "4.5": 4, "-1.9": -1, ".5": 0, "1e3": None, "": None, "2147483648": None, "1,200": None,
        "75/mo": None, "500000+": None, " 12 ": 12, "3 ": None, "+7": 7, ".": 0, "-": None,
        "760000": 760000, None: None,
    }
    for raw, want in cases.items():
        assert one(spark, K.lenient_int, raw) == want, raw


def test_hand_float_casts(spark):
    got = one(spark, K.lenient_float, "2.5")
    assert got == 2.5
    assert one(spark, K.lenient_float, "2.4") == __import__("struct").unpack("f", __import__("struct").pack("f", 2.4))[0]
    for raw in ["", "N/A", "2,5", "NaN", "Infinity", None]:
        assert one(spark, K.lenient_float, raw) is None, raw


def reference_int(text):
    """The lenient integer rule written directly in Python."""
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    import re

    m = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", t)
    if not m or not re.search(r"[0-9.]", t):
        return None
    v = int(m.group(1) + "0" + m.group(2))
    return v if -(2**31) <= v < 2**31 else None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.from_regex(r"\A[ ]?[+-]?[0-9]{0,11}(\.[0-9]{0,3})?[ a-z,]?\Z"), min_size=1, max_size=25))
def test_integer_cast_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r["o"] for r in df.select(K.lenient_int("v").alias("o")).collect()]
    assert got == [reference_int(t) for t in texts]


def test_float_nearest(spark):
    df = spark.createDataFrame([("1e3",), ("-0.25",), (" 3 ",)], "v string")
    got = [r["o"] for r in df.select(K.lenient_float("v").alias("o")).collect()]
    assert got[0] == 1000.0 and got[1] == -0.25 and got[2] == 3.0 and not any(math.isnan(x) for x in got)
