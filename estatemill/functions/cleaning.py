"""Cleaning and defaults applied by the producer before a listing is published.

Every function maps a Column to a Column with built-in expressions, so a whole cleaning pass is
one projection inside whole-stage code generation.  Removal is literal, case-sensitive and of
every occurrence; nothing is trimmed.  Callers blank NULL text first with :func:`blank_nulls`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatemill.schema import (
    DEFAULT_COUNTY,
    EM_DASH,
    GENERATED_APN_PREFIX,
    WIRE_FIELDS,
    WIRE_TEXT_FIELDS,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: Column | str) -> Column:
    """NULL text becomes ''."""
    return F.coalesce(_col(c), F.lit(""))


def first_token(c: Column | str) -> Column:
    """Text before the first U+0020 space, or all of it when there is none."""
    return F.substring_index(_col(c), " ", 1)


def clean_address(c: Column | str) -> Column:
    """Remove commas."""
    return F.translate(_col(c), ",", "")


def clean_price(c: Column | str) -> Column:
    """Remove dollar signs and commas: '$500,000+' gives '500000+'."""
    return F.translate(_col(c), "$,", "")


def clean_room_count(c: Column | str) -> Column:
    """First token of a bed or bath count: '4.5 baths' gives '4.5'."""
    return first_token(c)


def clean_hoa_fee(c: Column | str) -> Column:
    """First token, then remove '$', 'N/A' and 'n/a' in that order; commas stay."""
    no_dollar = F.translate(first_token(c), "$", "")
    return F.replace(F.replace(no_dollar, F.lit("N/A"), F.lit("")), F.lit("n/a"), F.lit(""))


def clean_agent_fee(c: Column | str) -> Column:
    """First token without percent signs: '2.5% commission' gives '2.5'."""
    return F.translate(first_token(c), "%", "")


def clean_area(c: Column | str) -> Column:
    """Remove commas and dash placeholders: '1,442' gives '1442'."""
    return F.translate(_col(c), "," + EM_DASH, "")


def clean_placeholder(c: Column | str) -> Column:
    """Remove dash placeholders."""
    return F.translate(_col(c), EM_DASH, "")


def clean_parcel_number(c: Column | str) -> Column:
    """Remove spaces, hyphens and dashes; leading zeros stay, the result is text."""
    return F.translate(_col(c), " -" + EM_DASH, "")


def validate_contact(c: Column | str) -> Column:
    """Keep a contact only if it contains '@'; otherwise ''."""
    col = _col(c)
    return F.when(F.instr(col, "@") > 0, col).otherwise(F.lit(""))


def generated_parcel_number(link: Column | str) -> Column:
    """Stable stand-in parcel number: the prefix plus the hex MD5 of the link's UTF-8 bytes.

    The same link always gets the same number, across runs and task retries.  Cleaned parcel
    numbers never contain '-', so a generated one cannot collide with a real one.
    """
    return F.concat(F.lit(GENERATED_APN_PREFIX), F.md5(F.encode(blank(link), "UTF-8")))


def fill_parcel_number(apn: Column | str, link: Column | str) -> Column:
    """An empty (cleaned) parcel number becomes the generated one for the link."""
    a = _col(apn)
    return F.when(a == "", generated_parcel_number(link)).otherwise(a)


def fill_county(c: Column | str, default: str = DEFAULT_COUNTY) -> Column:
    """An empty county becomes ``default``; a lone space is not empty."""
    col = _col(c)
    return F.when(col == "", F.lit(default)).otherwise(col)


def compact_photos(c: Column | str) -> Column:
    """Drop NULL and empty URLs, keeping order and duplicates; a NULL list becomes []."""
    return F.coalesce(
        F.filter(_col(c), lambda x: x.isNotNull() & (x != "")),
        F.array().cast("array<string>"),
    )


def cleaned_wire_columns(prefix: str = "") -> dict[str, Column]:
    """Expressions for the 20 cleaned wire fields over raw columns named ``prefix + field``.

    NULL text becomes '' first; then each field gets its own cleaning, the contact check and
    the two defaults.  Returned in wire order.
    """
    raw = {f: blank(F.col(prefix + f)) for f in WIRE_TEXT_FIELDS}
    apn = clean_parcel_number(raw["APN"])
    out = {
        "address": clean_address(raw["address"]),
        "price": clean_price(raw["price"]),
        "beds": clean_room_count(raw["beds"]),
        "baths": clean_room_count(raw["baths"]),
        "link": raw["link"],
        "photos": compact_photos(F.col(prefix + "photos")),
        "hoa_fee": clean_hoa_fee(raw["hoa_fee"]),
        "buyers_agent_fee": clean_agent_fee(raw["buyers_agent_fee"]),
        "listing_agent_name": raw["listing_agent_name"],
        "listing_agent_contact": validate_contact(raw["listing_agent_contact"]),
        "site_agent_name": raw["site_agent_name"],
        "finished_sqft": clean_area(raw["finished_sqft"]),
        "unfinished_sqft": clean_area(raw["unfinished_sqft"]),
        "total_sqft": clean_area(raw["total_sqft"]),
        "stories": clean_placeholder(raw["stories"]),
        "style": clean_placeholder(raw["style"]),
        "year_built": clean_placeholder(raw["year_built"]),
        "year_renovated": clean_placeholder(raw["year_renovated"]),
        "county": fill_county(clean_placeholder(raw["county"])),
        "APN": fill_parcel_number(apn, raw["link"]),
    }
    return {f: out[f] for f in WIRE_FIELDS}


def clean_listings(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Apply the producer's cleaning and defaults to raw listings, giving wire records.

    ``keep`` names lineage columns carried in front of the 20 wire fields.  One projection,
    no shuffle; the output has as many rows as the input.
    """
    keep = keep or []
    exprs = cleaned_wire_columns()
    return raw.select(*[F.col(c) for c in keep], *[e.alias(f) for f, e in exprs.items()])
