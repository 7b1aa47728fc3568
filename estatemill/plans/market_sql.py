"""Reference SQL (DuckDB dialect) for the cross-version market and agent reports.

Written independently of the Spark code over the stored datasets, so the tests can compare
both.  Built on the counted, classified and typed messages of the message-consumption SQL.
"""

import math

from estatemill.plans.properties_sql import CLASSIFIED_CTE, TABLE_AFTER_LOAD_CTE

AGENT_CONTACT_CHANGES_SQL = f"""WITH {CLASSIFIED_CTE},
v AS (
  SELECT APN, county, nullif(listing_agent_name, '') AS agent, nullif(listing_agent_contact, '') AS contact,
    lag(nullif(listing_agent_name, '')) OVER w AS prev_agent,
    lag(nullif(listing_agent_contact, '')) OVER w AS prev_contact
  FROM typed WINDOW w AS (PARTITION BY APN, county ORDER BY "timestamp", "partition", "offset")
)
SELECT agent AS listing_agent_name, count(DISTINCT (APN, county)) AS homes,
  count(*) FILTER (WHERE prev_agent = agent) AS version_pairs,
  count(*) FILTER (WHERE prev_agent = agent AND contact IS DISTINCT FROM prev_contact) AS contact_changes,
  CASE WHEN count(*) FILTER (WHERE prev_agent = agent) > 0 THEN
    (count(*) FILTER (WHERE prev_agent = agent AND contact IS DISTINCT FROM prev_contact))::DOUBLE
    / count(*) FILTER (WHERE prev_agent = agent) END AS change_rate
FROM v WHERE agent IS NOT NULL GROUP BY agent"""

LISTING_LIFETIME_PER_COUNTY_SQL = f"""WITH {CLASSIFIED_CTE},
h AS (
  SELECT county, ((max(epoch_us("timestamp")) - min(epoch_us("timestamp"))) // 86400000000)::INTEGER AS days
  FROM typed GROUP BY APN, county
)
SELECT county, count(*) AS homes, avg(days) AS avg_days, max(days) AS max_days,
  count(*) FILTER (WHERE days = 0) AS same_day,
  count(*) FILTER (WHERE days BETWEEN 1 AND 7) AS within_week,
  count(*) FILTER (WHERE days BETWEEN 8 AND 30) AS within_month,
  count(*) FILTER (WHERE days BETWEEN 31 AND 90) AS within_quarter,
  count(*) FILTER (WHERE days >= 91) AS longer
FROM h GROUP BY county"""

PRICE_PER_SQFT_BY_STYLE_SQL = f"""WITH {TABLE_AFTER_LOAD_CTE},
h AS (
  SELECT county, style, price / finished_sqft AS ppsf, ln(price / finished_sqft) AS l
  FROM after WHERE price > 0 AND finished_sqft > 0 AND coalesce(style, '') <> ''
),
g AS (SELECT county, style, avg(l) AS m FROM h GROUP BY county, style)
SELECT h.county, h.style, count(*) AS homes, avg(ppsf) AS avg_price_per_sqft,
  exp(any_value(g.m)) AS geo_mean_price_per_sqft, min(ppsf) AS min_price_per_sqft,
  max(ppsf) AS max_price_per_sqft,
  count(*) FILTER (WHERE abs(l - g.m) > {math.log(10.0)!r}) AS suspect_areas
FROM h JOIN g ON h.county = g.county AND h.style = g.style GROUP BY h.county, h.style"""

AGENT_PRICE_REDUCTIONS_SQL = f"""WITH {CLASSIFIED_CTE},
v AS (
  SELECT APN, county, nullif(listing_agent_name, '') AS agent, price,
    last_value(price IGNORE NULLS) OVER (PARTITION BY APN, county ORDER BY "timestamp", "partition", "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM typed
),
e AS (
  SELECT agent, APN, county, coalesce(prev IS NOT NULL AND price IS NOT NULL AND price < prev, false) AS cut,
    CASE WHEN price < prev AND prev > 0 THEN (prev - price) / prev * 100.0 END AS pct
  FROM v WHERE agent IS NOT NULL
),
h AS (SELECT agent, count(*) FILTER (WHERE cut) AS cuts FROM e GROUP BY agent, APN, county)
SELECT h.agent AS listing_agent_name, count(*) AS homes, count(*) FILTER (WHERE cuts > 0) AS homes_with_cut,
  (count(*) FILTER (WHERE cuts > 0))::DOUBLE / count(*) AS share_with_cut, sum(cuts) AS cuts,
  any_value(p.avg_pct) AS avg_cut_pct, any_value(p.max_pct) AS max_cut_pct
FROM h JOIN (SELECT agent, avg(pct) AS avg_pct, max(pct) AS max_pct FROM e GROUP BY agent) p ON h.agent = p.agent
GROUP BY h.agent"""

DAYS_TO_FIRST_PRICE_CUT_SQL = f"""WITH {CLASSIFIED_CTE},
v AS (
  SELECT APN, county, "timestamp", price,
    last_value(price IGNORE NULLS) OVER (PARTITION BY APN, county ORDER BY "timestamp", "partition", "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM typed
),
h AS (
  SELECT county, min(epoch_us("timestamp")) AS first_us,
    min(epoch_us("timestamp")) FILTER (WHERE price < prev) AS cut_us
  FROM v GROUP BY APN, county
),
d AS (SELECT county, ((cut_us - first_us) // 86400000000)::INTEGER AS days FROM h)
SELECT county, count(*) AS homes, count(days) AS homes_with_cut,
  count(days)::DOUBLE / count(*) AS share_with_cut, avg(days) AS avg_days_to_cut,
  min(days) AS min_days_to_cut, max(days) AS max_days_to_cut
FROM d GROUP BY county"""

MARKET_SQL = {
    "agent_contact_changes": AGENT_CONTACT_CHANGES_SQL,
    "listing_lifetime_per_county": LISTING_LIFETIME_PER_COUNTY_SQL,
    "price_per_sqft_by_style": PRICE_PER_SQFT_BY_STYLE_SQL,
    "agent_price_reductions": AGENT_PRICE_REDUCTIONS_SQL,
    "days_to_first_price_cut": DAYS_TO_FIRST_PRICE_CUT_SQL,
}
