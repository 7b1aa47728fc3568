"""Jobs over staged raw listings: the producer's cleaning, serialisation and publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.functions import cleaning as C
from estatemill.operators.messages import encode_listings as encode
from estatemill.schema import ENVELOPE_SCHEMA
from estatemill.sources import messages
from estatemill.sources.tables import fresh_dir, read_table

LINEAGE = ["crawl_id", "card_pos"]


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def _per_field(spark: SparkSession, data_dir: str, exprs: dict[str, Column]) -> DataFrame:
    return raw_listings(spark, data_dir).select(*LINEAGE, *[e.alias(n) for n, e in exprs.items()])


def clean_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_field(spark, data_dir, {"address": C.clean_address(C.blank("address"))})


def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_field(spark, data_dir, {"price": C.clean_price(C.blank("price"))})


def clean_room_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_field(
        spark,
        data_dir,
        {"beds": C.clean_room_count(C.blank("beds")), "baths": C.clean_room_count(C.blank("baths"))},
    )


def clean_hoa_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_field(spark, data_dir, {"hoa_fee": C.clean_hoa_fee(C.blank("hoa_fee"))})


def clean_agent_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_field(spark, data_dir, {"buyers_agent_fee": C.clean_agent_fee(C.blank("buyers_agent_fee"))})


def clean_area(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["finished_sqft", "unfinished_sqft", "total_sqft"]
    return _per_field(spark, data_dir, {c: C.clean_area(C.blank(c)) for c in cols})


def clean_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["stories", "style", "year_built", "year_renovated", "county"]
    return _per_field(spark, data_dir, {c: C.clean_placeholder(C.blank(c)) for c in cols})


def clean_parcel_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_field(spark, data_dir, {"APN": C.clean_parcel_number(C.blank("APN"))})


def validate_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_field(
        spark, data_dir, {"listing_agent_contact": C.validate_contact(C.blank("listing_agent_contact"))}
    )


def fill_parcel_number(spark: SparkSession, data_dir: str) -> DataFrame:
    apn = C.fill_parcel_number(C.clean_parcel_number(C.blank("APN")), C.blank("link"))
    return _per_field(spark, data_dir, {"link": C.blank("link"), "APN": apn})


def fill_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_field(spark, data_dir, {"county": C.fill_county(C.clean_placeholder(C.blank("county")))})


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wire records of every staged raw listing, duplicates kept."""
    return C.clean_listings(raw_listings(spark, data_dir), keep=["crawl_id", "card_pos", "fetched_at"])


def encode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode(clean_listings(spark, data_dir), keep=LINEAGE)


def publish_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned staged listing published to a new topic folder, and its envelopes read back."""
    topic = fresh_dir(spark, "topic")
    messages.publish_listings(clean_listings(spark, data_dir), topic, time_col="fetched_at")
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(topic)
