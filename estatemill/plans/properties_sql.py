"""Reference SQL (DuckDB dialect) for message consumption and the table after the load.

Written independently of the Spark code, over views named after the stored datasets, so the
tests can compare both.  Envelopes are counted once per (topic, partition, offset).
"""

from estatemill.schema import INTEGER_FIELDS, TABLE_FIELDS, WIRE_FIELDS

_TEXT_FIELDS = [f for f in WIRE_FIELDS if f != "photos"]
_WS = r"[ \t\n\x0B\f\r]"
_INT_RE = rf"^{_WS}*([+-]?)([0-9]*)(\.[0-9]*)?{_WS}*$"
_DEC_RE = rf"^{_WS}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*$"


def _scalar_ok(f: str) -> str:
    return f"coalesce(json_type(jp, '$.{f}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)"


_PHOTOS_OK = (
    "coalesce(json_type(jp, '$.photos') = 'NULL' OR (json_type(jp, '$.photos') = 'ARRAY' AND "
    "coalesce(list_bool_and(list_transform(json_extract(jp, '$.photos[*]'), "
    "lambda x: json_type(x) = 'VARCHAR')), true)), true)"
)

# Field shapes, tested only once the payload is known to be a JSON object.
_FIELDS_OK = " AND ".join([_PHOTOS_OK] + [_scalar_ok(f) for f in _TEXT_FIELDS])


def _int(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{_INT_RE}') AND regexp_matches({c}, '[0-9.]') THEN "
        f"try_cast(regexp_extract({c}, '{_INT_RE}', 1) || '0' || regexp_extract({c}, '{_INT_RE}', 2) AS INTEGER) END"
    )


def _float(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{_DEC_RE}') THEN try_cast(trim({c}, ' \t\n\x0B\f\r') AS FLOAT) END"


def _typed(c: str) -> str:
    if c in INTEGER_FIELDS:
        return f"{_int(c)} AS {c}"
    if c == "buyers_agent_fee":
        return f"{_float(c)} AS {c}"
    return c


# Counted listing envelopes with payload text, well-formedness and reject reason.
CLASSIFIED_CTE = f"""
env AS (
  SELECT * EXCLUDE (_n) FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS _n
    FROM listing_messages WHERE topic = 'property_listings') WHERE _n = 1
),
dec AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS jp
  FROM (SELECT *, TRY(decode(value)) AS payload FROM env)
),
chk AS (
  SELECT *,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
         WHEN jp IS NULL THEN 'bad'
         WHEN json_type(jp) <> 'OBJECT' THEN 'bad'
         WHEN {_FIELDS_OK} THEN 'ok' ELSE 'bad' END AS _shape
  FROM dec
),
parsed AS (
  SELECT "partition", "offset", "timestamp", value, payload, jp, _shape,
    {", ".join(f"CASE WHEN _shape = 'ok' THEN json_extract_string(jp, '$.{f}') END AS {f}" for f in _TEXT_FIELDS)},
    CASE WHEN _shape = 'ok' AND json_type(jp, '$.photos') = 'ARRAY'
         THEN json_extract_string(jp, '$.photos[*]') END AS photos,
    CASE _shape WHEN 'empty' THEN 'empty_payload' WHEN 'bad' THEN 'malformed_json'
         ELSE CASE WHEN coalesce(json_extract_string(jp, '$.APN'), '') = ''
                     OR coalesce(json_extract_string(jp, '$.county'), '') = '' THEN 'missing_key' END
    END AS reject_reason
  FROM chk
),
typed AS (
  SELECT {", ".join(_typed(c) for c in TABLE_FIELDS)}, "timestamp", "partition", "offset"
  FROM parsed WHERE reject_reason IS NULL
)"""

_COLS = ", ".join(TABLE_FIELDS) + ', "timestamp", "partition", "offset"'

SPLIT_REJECTS_SQL = f"WITH {CLASSIFIED_CTE} SELECT \"partition\", \"offset\", reject_reason FROM parsed"

CAST_INTEGERS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT "partition", "offset", {", ".join(f"{_int(c)} AS {c}" for c in INTEGER_FIELDS)}
FROM parsed WHERE reject_reason IS NULL OR reject_reason = 'missing_key'"""

CAST_AGENT_FEE_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT "partition", "offset", {_float("buyers_agent_fee")} AS buyers_agent_fee
FROM parsed WHERE reject_reason IS NULL OR reject_reason = 'missing_key'"""

LATEST_PER_KEY_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY APN, county ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS _r
  FROM typed) WHERE _r = 1"""

# The property table after the load: stored rows and accepted messages, newest per key.
TABLE_AFTER_LOAD_CTE = f"""{CLASSIFIED_CTE},
after AS (
  SELECT {_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY APN, county ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS _r
    FROM (SELECT {_COLS} FROM typed UNION ALL SELECT {_COLS} FROM properties_current)) WHERE _r = 1
)"""

UPSERT_PROPERTIES_SQL = f"WITH {TABLE_AFTER_LOAD_CTE} SELECT * FROM after"

COUNTY_MARKET_SUMMARY_SQL = f"""WITH {TABLE_AFTER_LOAD_CTE}
SELECT county, count(*) AS homes, count(price) AS priced, median(price)::DOUBLE AS median_price,
  min(price) AS min_price, max(price) AS max_price,
  avg(CASE WHEN price > 0 AND finished_sqft > 0 THEN price / finished_sqft END) AS price_per_sqft
FROM after GROUP BY county"""

TOP_PRICED_PER_COUNTY_SQL = f"""WITH {TABLE_AFTER_LOAD_CTE}
SELECT county, APN, price, rank FROM (
  SELECT county, APN, price, rank() OVER (PARTITION BY county ORDER BY price DESC)::INTEGER AS rank
  FROM after WHERE price IS NOT NULL) WHERE rank <= 5"""

LISTING_AGENT_LEADERBOARD_SQL = f"""WITH {TABLE_AFTER_LOAD_CTE}
SELECT listing_agent_name, count(*) AS homes,
  count(*) FILTER (WHERE coalesce(listing_agent_contact, '') <> '') AS with_contact, avg(price) AS avg_price
FROM after WHERE coalesce(listing_agent_name, '') <> '' GROUP BY listing_agent_name"""

PHOTO_REUSE_SQL = f"""WITH {TABLE_AFTER_LOAD_CTE}
SELECT photo_url, count(*) AS homes FROM (
  SELECT DISTINCT APN, county, unnest(photos) AS photo_url FROM after)
WHERE coalesce(photo_url, '') <> '' GROUP BY photo_url HAVING count(*) >= 2"""

GENERATED_KEY_HOMES_SQL = f"""WITH {TABLE_AFTER_LOAD_CTE}
SELECT link, count(*) AS keys, list_sort(list(APN)) AS apns
FROM after WHERE NOT regexp_full_match(APN, '[0-9]+') AND link IS NOT NULL
GROUP BY link HAVING count(*) >= 2"""

STALE_PROPERTIES_SQL = f"""WITH {TABLE_AFTER_LOAD_CTE},
m AS (SELECT max(epoch_us("timestamp")) AS t FROM after)
SELECT APN, county, "timestamp", ((m.t - epoch_us("timestamp")) // 86400000000)::INTEGER AS days_stale
FROM after, m WHERE m.t - epoch_us("timestamp") > 30 * 86400000000"""

MONTHLY_COUNTY_PRICES_SQL = f"""WITH {TABLE_AFTER_LOAD_CTE},
dedup AS (SELECT *, date_trunc('month', ("timestamp" AT TIME ZONE 'UTC'))::DATE AS month FROM typed),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY APN, county, month
                 ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS _r FROM dedup) WHERE _r = 1)
SELECT county, month, count(*) AS homes, avg(price) AS avg_price FROM latest GROUP BY county, month"""

STALE_UPDATES_IGNORED_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT t."partition", t."offset", t.APN, t.county, t."timestamp", s."timestamp" AS stored_timestamp
FROM typed t JOIN properties_current s ON t.APN = s.APN AND t.county = s.county
WHERE (t."timestamp", t."partition", t."offset") < (s."timestamp", s."partition", s."offset")"""

UPSERT_CHANGE_SUMMARY_SQL = f"""WITH {CLASSIFIED_CTE},
m AS (SELECT APN, county, max(("timestamp", "partition", "offset")) AS o FROM typed GROUP BY APN, county),
s AS (SELECT APN, county, ("timestamp", "partition", "offset") AS o FROM properties_current),
j AS (
  SELECT CASE WHEN s.o IS NULL THEN 'inserted' WHEN m.o IS NULL THEN 'untouched'
              WHEN m.o > s.o THEN 'replaced' ELSE 'kept' END AS outcome
  FROM m FULL OUTER JOIN s ON m.APN = s.APN AND m.county = s.county),
o AS (SELECT unnest(['inserted', 'replaced', 'kept', 'untouched']) AS outcome)
SELECT o.outcome, count(j.outcome) AS keys FROM o LEFT JOIN j ON o.outcome = j.outcome GROUP BY o.outcome"""

DUPLICATE_MESSAGE_REPORT_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT md5(payload) AS payload_md5, any_value(APN) AS APN, any_value(county) AS county, count(*) AS copies,
  min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM parsed WHERE reject_reason IS NULL GROUP BY payload HAVING count(*) >= 2"""

FREQUENT_HOMES_SQL = f"""WITH {CLASSIFIED_CTE},
n AS (SELECT count(*) AS total FROM typed)
SELECT APN, county, count(*) / any_value(n.total) AS share_estimate
FROM typed, n GROUP BY APN, county HAVING count(*) >= 0.01 * any_value(n.total)"""

PRICE_CHANGE_EVENTS_SQL = f"""WITH {CLASSIFIED_CTE},
seq AS (
  SELECT APN, county, "partition", "offset", "timestamp", price AS new_price,
    last_value(price IGNORE NULLS) OVER (PARTITION BY APN, county ORDER BY "timestamp", "partition", "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_price
  FROM typed)
SELECT APN, county, "partition", "offset", "timestamp", old_price, new_price,
  CASE WHEN old_price <> 0 THEN (new_price - old_price) / old_price * 100.0 END AS change_pct
FROM seq WHERE old_price IS NOT NULL AND new_price IS NOT NULL AND old_price <> new_price"""

PROPERTIES_SQL = {
    "split_rejects": SPLIT_REJECTS_SQL,
    "cast_integers": CAST_INTEGERS_SQL,
    "cast_agent_fee": CAST_AGENT_FEE_SQL,
    "latest_per_key": LATEST_PER_KEY_SQL,
    "upsert_properties": UPSERT_PROPERTIES_SQL,
    "county_market_summary": COUNTY_MARKET_SUMMARY_SQL,
    "top_priced_per_county": TOP_PRICED_PER_COUNTY_SQL,
    "listing_agent_leaderboard": LISTING_AGENT_LEADERBOARD_SQL,
    "photo_reuse_across_properties": PHOTO_REUSE_SQL,
    "generated_key_homes": GENERATED_KEY_HOMES_SQL,
    "stale_properties": STALE_PROPERTIES_SQL,
    "monthly_county_prices": MONTHLY_COUNTY_PRICES_SQL,
    "frequent_homes": FREQUENT_HOMES_SQL,
}

DECODE_PAYLOAD_SQL = """
SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS payload FROM listing_messages"""

PARSE_LISTINGS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT "partition", "offset", "timestamp", {", ".join(WIRE_FIELDS)},
  CASE WHEN _shape = 'bad' THEN payload END AS corrupt_record
FROM parsed"""

PROJECT_PROPERTIES_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT {_COLS} FROM parsed WHERE reject_reason IS NULL OR reject_reason = 'missing_key'"""

LISTING_ENVELOPES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM listing_messages
WHERE topic = 'property_listings'"""

DISTINCT_ENVELOPES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS _n
  FROM listing_messages WHERE topic = 'property_listings') WHERE _n = 1"""

REJECT_COUNTS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT coalesce(reject_reason, 'accepted') AS outcome, count(*) AS messages FROM parsed GROUP BY 1"""

HOURLY_LISTING_COUNTS_SQL = f"""WITH {CLASSIFIED_CTE},
h AS (SELECT *, make_timestamptz((epoch_us("timestamp") // 3600000000) * 3600000000) AS window_start FROM typed)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS messages,
  count(DISTINCT (APN, county)) AS homes
FROM h GROUP BY window_start"""

LISTING_SESSIONS_SQL = f"""WITH {CLASSIFIED_CTE},
marked AS (
  SELECT APN, county, "timestamp", "partition", "offset",
    CASE WHEN epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) <= 3 * 86400000000 THEN 0 ELSE 1 END AS _new
  FROM typed WINDOW w AS (PARTITION BY APN, county ORDER BY "timestamp", "partition", "offset")
),
numbered AS (
  SELECT *, sum(_new) OVER (PARTITION BY APN, county ORDER BY "timestamp", "partition", "offset"
    ROWS UNBOUNDED PRECEDING) AS _s FROM marked
)
SELECT APN, county, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS messages
FROM numbered GROUP BY APN, county, _s"""

_VERSIONED = sorted(f for f in TABLE_FIELDS if f not in ("APN", "county"))

PROPERTY_VERSION_HISTORY_SQL = f"""WITH {CLASSIFIED_CTE},
v AS (
  SELECT APN, county, "partition", "offset", "timestamp",
    row_number() OVER w AS version,
    count(*) OVER (PARTITION BY APN, county) AS total,
    list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _VERSIONED)}],
      lambda c: c IS NOT NULL) AS _changed
  FROM typed WINDOW w AS (PARTITION BY APN, county ORDER BY "timestamp", "partition", "offset")
)
SELECT APN, county, "partition", "offset", "timestamp", version::INTEGER AS version,
  CASE WHEN version > 1 THEN _changed END AS changed, version = total AS is_latest
FROM v"""

PROPERTIES_SQL.update(
    {
        "decode_payload": DECODE_PAYLOAD_SQL,
        "parse_listings": PARSE_LISTINGS_SQL,
        "project_properties": PROJECT_PROPERTIES_SQL,
    }
)
