"""Column names, types and constants shared by every job.

A *wire record* is the cleaned listing as it travels on the message topic: 19 strings and a
string array.  The *property table* is the typed, stored form, keyed by parcel number (APN) and
county, with the ordering columns of the message that last wrote each row.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic that carries listing messages; other topics on the same capture are ignored.
LISTING_TOPIC = "property_listings"

# County written for listings whose county is missing.
DEFAULT_COUNTY = "Fake County"

# Prefix of parcel numbers generated from the listing link when the page gives none.
GENERATED_APN_PREFIX = "gen-"

# The dash the site prints as a placeholder for a missing value (U+2014).
EM_DASH = "—"

CARD_FIELDS = ["address", "price", "beds", "baths", "link"]

# Extraction sections and the fields each one supplies, in contract order.
SECTION_FIELDS = {
    "key_details": ["hoa_fee", "buyers_agent_fee"],
    "listing_agent": ["listing_agent_name", "listing_agent_contact"],
    "site_agent": ["site_agent_name"],
    "public_facts": [
        "finished_sqft",
        "unfinished_sqft",
        "total_sqft",
        "stories",
        "style",
        "year_built",
        "year_renovated",
        "county",
        "APN",
    ],
}
SECTIONS = list(SECTION_FIELDS)
SECTION_FIELD_NAMES = [f for fields in SECTION_FIELDS.values() for f in fields]

# Wire order of the 20 listing fields.
WIRE_FIELDS = CARD_FIELDS + ["photos"] + SECTION_FIELD_NAMES
WIRE_TEXT_FIELDS = [f for f in WIRE_FIELDS if f != "photos"]

# Stored table order of the same 20 fields.
TABLE_FIELDS = [
    "APN",
    "address",
    "county",
    "price",
    "beds",
    "baths",
    "link",
    "photos",
    "hoa_fee",
    "buyers_agent_fee",
    "listing_agent_name",
    "listing_agent_contact",
    "site_agent_name",
    "finished_sqft",
    "unfinished_sqft",
    "total_sqft",
    "stories",
    "style",
    "year_built",
    "year_renovated",
]
KEY_COLUMNS = ["APN", "county"]
ORDER_COLUMNS = ["timestamp", "partition", "offset"]
TABLE_COLUMNS = TABLE_FIELDS + ORDER_COLUMNS

INTEGER_FIELDS = [
    "price",
    "beds",
    "baths",
    "hoa_fee",
    "finished_sqft",
    "unfinished_sqft",
    "total_sqft",
    "stories",
    "year_built",
    "year_renovated",
]
FLOAT_FIELDS = ["buyers_agent_fee"]

# Columns compared between consecutive versions of a property (everything but the key).
VERSIONED_FIELDS = [f for f in TABLE_FIELDS if f not in KEY_COLUMNS]


def _field_type(name: str) -> T.DataType:
    if name == "photos":
        return T.ArrayType(T.StringType())
    if name in INTEGER_FIELDS:
        return T.IntegerType()
    if name in FLOAT_FIELDS:
        return T.FloatType()
    return T.StringType()


WIRE_SCHEMA = T.StructType(
    [
        T.StructField(f, T.ArrayType(T.StringType()) if f == "photos" else T.StringType())
        for f in WIRE_FIELDS
    ]
)

PROPERTY_SCHEMA = T.StructType(
    [T.StructField(f, _field_type(f)) for f in TABLE_FIELDS]
    + [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

CRAWL_RUN_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("backend", T.StringType()),
    ]
)

RAW_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("link", T.StringType()),
    ]
    + [
        T.StructField(f, T.ArrayType(T.StringType()) if f == "photos" else T.StringType())
        for f in WIRE_FIELDS
        if f != "link"
    ]
)

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("replied_at", T.TimestampType()),
        T.StructField("reply", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

FIELD_LABEL_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("field", T.StringType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("stage", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Declared schema of every stored dataset the jobs read; files are never schema-inferred.
TABLE_SCHEMAS = {
    "crawl_pages": PAGE_SCHEMA,
    "crawl_runs": CRAWL_RUN_SCHEMA,
    "raw_listings": RAW_LISTING_SCHEMA,
    "extraction_replies": REPLY_SCHEMA,
    "listing_messages": ENVELOPE_SCHEMA,
    "properties_current": PROPERTY_SCHEMA,
    "field_labels": FIELD_LABEL_SCHEMA,
}
