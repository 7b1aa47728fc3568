"""Reference SQL (DuckDB dialect) for the staging jobs, over a view ``raw_listings``.

Each statement restates, independently of the Spark code, what one job returns; the tests run
both and compare.  The dash in the literals is U+2014.
"""

_B = "coalesce({c}, '')"


def _b(c: str) -> str:
    return _B.format(c=c)


CLEAN_ADDRESS_SQL = f"SELECT crawl_id, card_pos, replace({_b('address')}, ',', '') AS address FROM raw_listings"

CLEAN_PRICE_SQL = f"SELECT crawl_id, card_pos, translate({_b('price')}, '$,', '') AS price FROM raw_listings"

CLEAN_ROOM_COUNT_SQL = (
    f"SELECT crawl_id, card_pos, split_part({_b('beds')}, ' ', 1) AS beds, "
    f"split_part({_b('baths')}, ' ', 1) AS baths FROM raw_listings"
)

CLEAN_HOA_FEE_SQL = (
    f"SELECT crawl_id, card_pos, replace(replace(replace(split_part({_b('hoa_fee')}, ' ', 1), '$', ''), "
    "'N/A', ''), 'n/a', '') AS hoa_fee FROM raw_listings"
)

CLEAN_AGENT_FEE_SQL = (
    f"SELECT crawl_id, card_pos, replace(split_part({_b('buyers_agent_fee')}, ' ', 1), '%', '') "
    "AS buyers_agent_fee FROM raw_listings"
)

CLEAN_AREA_SQL = (
    "SELECT crawl_id, card_pos, "
    + ", ".join(f"translate({_b(c)}, ',—', '') AS {c}" for c in ["finished_sqft", "unfinished_sqft", "total_sqft"])
    + " FROM raw_listings"
)

CLEAN_PLACEHOLDER_SQL = (
    "SELECT crawl_id, card_pos, "
    + ", ".join(
        f"replace({_b(c)}, '—', '') AS {c}" for c in ["stories", "style", "year_built", "year_renovated", "county"]
    )
    + " FROM raw_listings"
)

CLEAN_PARCEL_NUMBER_SQL = f"SELECT crawl_id, card_pos, translate({_b('APN')}, ' -—', '') AS APN FROM raw_listings"

VALIDATE_CONTACT_SQL = (
    f"SELECT crawl_id, card_pos, CASE WHEN strpos({_b('listing_agent_contact')}, '@') > 0 "
    f"THEN {_b('listing_agent_contact')} ELSE '' END AS listing_agent_contact FROM raw_listings"
)

_APN = f"translate({_b('APN')}, ' -—', '')"
_FILLED_APN = f"CASE WHEN {_APN} = '' THEN 'gen-' || md5({_b('link')}) ELSE {_APN} END"

FILL_PARCEL_NUMBER_SQL = f"SELECT crawl_id, card_pos, {_b('link')} AS link, {_FILLED_APN} AS APN FROM raw_listings"

_COUNTY = f"replace({_b('county')}, '—', '')"

FILL_COUNTY_SQL = (
    f"SELECT crawl_id, card_pos, CASE WHEN {_COUNTY} = '' THEN 'Fake County' ELSE {_COUNTY} END AS county "
    "FROM raw_listings"
)

CLEAN_LISTINGS_SQL = f"""
SELECT crawl_id, card_pos, fetched_at,
  replace({_b('address')}, ',', '') AS address,
  translate({_b('price')}, '$,', '') AS price,
  split_part({_b('beds')}, ' ', 1) AS beds,
  split_part({_b('baths')}, ' ', 1) AS baths,
  {_b('link')} AS link,
  coalesce(list_filter(photos, lambda x: x IS NOT NULL AND x <> ''), []::VARCHAR[]) AS photos,
  replace(replace(replace(split_part({_b('hoa_fee')}, ' ', 1), '$', ''), 'N/A', ''), 'n/a', '') AS hoa_fee,
  replace(split_part({_b('buyers_agent_fee')}, ' ', 1), '%', '') AS buyers_agent_fee,
  {_b('listing_agent_name')} AS listing_agent_name,
  CASE WHEN strpos({_b('listing_agent_contact')}, '@') > 0 THEN {_b('listing_agent_contact')} ELSE '' END
    AS listing_agent_contact,
  {_b('site_agent_name')} AS site_agent_name,
  translate({_b('finished_sqft')}, ',—', '') AS finished_sqft,
  translate({_b('unfinished_sqft')}, ',—', '') AS unfinished_sqft,
  translate({_b('total_sqft')}, ',—', '') AS total_sqft,
  replace({_b('stories')}, '—', '') AS stories,
  replace({_b('style')}, '—', '') AS style,
  replace({_b('year_built')}, '—', '') AS year_built,
  replace({_b('year_renovated')}, '—', '') AS year_renovated,
  CASE WHEN {_COUNTY} = '' THEN 'Fake County' ELSE {_COUNTY} END AS county,
  {_FILLED_APN} AS APN
FROM raw_listings
"""

STAGING_SQL = {
    "clean_address": CLEAN_ADDRESS_SQL,
    "clean_price": CLEAN_PRICE_SQL,
    "clean_room_count": CLEAN_ROOM_COUNT_SQL,
    "clean_hoa_fee": CLEAN_HOA_FEE_SQL,
    "clean_agent_fee": CLEAN_AGENT_FEE_SQL,
    "clean_area": CLEAN_AREA_SQL,
    "clean_placeholder": CLEAN_PLACEHOLDER_SQL,
    "clean_parcel_number": CLEAN_PARCEL_NUMBER_SQL,
    "validate_contact": VALIDATE_CONTACT_SQL,
    "fill_parcel_number": FILL_PARCEL_NUMBER_SQL,
    "fill_county": FILL_COUNTY_SQL,
    "clean_listings": CLEAN_LISTINGS_SQL,
}
