"""Reference SQL (DuckDB dialect) for the stored model replies, over a view ``extraction_replies``."""

from estatemill.schema import SECTION_FIELDS, SECTIONS

# A reply counts when, trimmed of white space, it is exactly one JSON object.
_VALID_CTE = """
r AS (
  SELECT *, CASE WHEN json_valid(trim(reply, ' \t\n\r')) THEN trim(reply, ' \t\n\r') END AS _j
  FROM extraction_replies
),
v AS (SELECT *, CASE WHEN json_type(_j) = 'OBJECT' THEN _j END AS jr FROM r)"""

_PICK = ",\n  ".join(
    f"max(CASE WHEN section = '{s}' THEN jr END) AS r_{s}" for s in SECTIONS
)
_FIELDS = ",\n  ".join(
    f"coalesce(json_extract_string(r_{s}, '$.{f}'), '') AS {f}" for s in SECTIONS for f in SECTION_FIELDS[s]
)
_BAD = " , ".join(f"CASE WHEN r_{s} IS NULL THEN '{s}' END" for s in sorted(SECTIONS))

PARSE_EXTRACTION_REPLIES_SQL = f"""WITH {_VALID_CTE},
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY crawl_id, url, section
      ORDER BY attempt DESC, replied_at DESC, request_id DESC) AS _n
    FROM v WHERE jr IS NOT NULL) WHERE _n = 1
),
listings AS (SELECT DISTINCT crawl_id, url FROM extraction_replies),
picked AS (
  SELECT l.crawl_id, l.url,
  {_PICK}
  FROM listings l LEFT JOIN best b ON l.crawl_id = b.crawl_id AND l.url = b.url
  GROUP BY l.crawl_id, l.url
)
SELECT crawl_id, url,
  {_FIELDS},
  list_filter([{_BAD}], lambda s: s IS NOT NULL) AS bad_sections
FROM picked"""

MODEL_REPLY_FAILURES_SQL = f"""WITH {_VALID_CTE},
req AS (
  SELECT section, crawl_id, url, count(*) AS attempts, count(error) AS errors,
    count(*) FILTER (WHERE reply IS NOT NULL AND jr IS NULL) AS invalid, bool_or(jr IS NOT NULL) AS resolved
  FROM v GROUP BY section, crawl_id, url
)
SELECT section, count(*) AS requests, sum(attempts)::BIGINT AS attempts, sum(errors)::BIGINT AS errors,
  sum(invalid)::BIGINT AS invalid, count(*) FILTER (WHERE NOT resolved) AS unresolved
FROM req GROUP BY section"""

MODEL_SQL = {
}
