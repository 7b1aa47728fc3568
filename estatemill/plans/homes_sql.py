"""Reference SQL (DuckDB dialect) for last known values, the price index and replayed messages."""

from estatemill.plans.properties_sql import CLASSIFIED_CTE
from estatemill.schema import PROPERTY_SCHEMA, TABLE_FIELDS, VERSIONED_FIELDS


def _value(c: str) -> str:
    """A column with '' and empty lists as NULL."""
    kind = PROPERTY_SCHEMA[c].dataType.typeName()
    return f"CASE WHEN len({c}) > 0 THEN {c} END" if kind == "array" else f"nullif({c}, '')" if kind == "string" else c


_COLS = ", ".join(TABLE_FIELDS) + ', "timestamp", "partition", "offset"'
_LAST = ", ".join(f"last_value({_value(c)} IGNORE NULLS) OVER w AS _k_{c}" for c in VERSIONED_FIELDS)
_OUT = ", ".join(c if c in ("APN", "county") else f"coalesce(_k_{c}, {c}) AS {c}" for c in TABLE_FIELDS)
_FILLED = ", ".join(f"CASE WHEN ({_value(c)}) IS NULL AND _k_{c} IS NOT NULL THEN '{c}' END" for c in sorted(VERSIONED_FIELDS))

LAST_KNOWN_PROPERTY_VALUES_SQL = f"""WITH {CLASSIFIED_CTE},
versions AS (SELECT {_COLS}, 1 AS src FROM typed UNION ALL SELECT {_COLS}, 0 FROM properties_current),
seen AS (
  SELECT *, {_LAST}, lead(src) OVER w IS NULL AS newest FROM versions
  WINDOW w AS (PARTITION BY APN, county ORDER BY "timestamp", "partition", "offset", src)
)
SELECT {_OUT}, "timestamp", list_filter([{_FILLED}], lambda c: c IS NOT NULL) AS filled FROM seen WHERE newest"""

COUNTY_PRICE_INDEX_SQL = f"""WITH {CLASSIFIED_CTE},
p AS (
  SELECT county, APN, date_trunc('month', "timestamp" AT TIME ZONE 'UTC')::DATE AS month,
    arg_max(price, ("timestamp", "partition", "offset")) AS price
  FROM typed WHERE price > 0 GROUP BY ALL
),
m AS (SELECT county, month, lag(month) OVER (PARTITION BY county ORDER BY month) AS before FROM (SELECT DISTINCT county, month FROM p)),
c AS (
  SELECT m.county, m.month, count(b.price) AS pairs, avg(ln(a.price / b.price)) AS step
  FROM m JOIN p a USING (county, month)
  LEFT JOIN p b ON b.county = m.county AND b.month = m.before AND b.APN = a.APN GROUP BY ALL
)
SELECT county, month, pairs, exp(step) AS change,
  100 * exp(coalesce(sum(step) OVER (PARTITION BY county ORDER BY month), 0)) AS price_index FROM c"""

REPLAY_REJECTED_MESSAGES_SQL = f"""WITH {CLASSIFIED_CTE},
known AS (
  SELECT link, arg_max((APN, county), ("timestamp", "partition", "offset")) AS k
  FROM parsed WHERE reject_reason IS NULL AND link <> '' GROUP BY link
),
r AS (
  SELECT parsed.*, k, reject_reason = 'missing_key' AND coalesce(link, '') <> '' AS able
  FROM parsed LEFT JOIN known USING (link) WHERE reject_reason IS NOT NULL
)
SELECT "partition", "offset", reject_reason,
  CASE WHEN able THEN CASE WHEN k IS NULL THEN 'default' ELSE 'topic' END END AS source,
  CASE WHEN able THEN coalesce(nullif(APN, ''), k[1], 'gen-' || md5(link)) END AS APN,
  CASE WHEN able THEN coalesce(nullif(county, ''), k[2], 'Fake County') END AS county FROM r"""

HOMES_SQL = {
    "last_known_property_values": LAST_KNOWN_PROPERTY_VALUES_SQL,
    "county_price_index": COUNTY_PRICE_INDEX_SQL,
    "replay_rejected_messages": REPLAY_REJECTED_MESSAGES_SQL,
}
