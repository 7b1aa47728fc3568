"""Reference SQL (DuckDB dialect) for the streaming jobs.

Over the whole stream each job must return what a batch statement over the captured topic
returns, so the statements are those of the batch jobs.
"""

from estatemill.plans.properties_sql import (
    DISTINCT_ENVELOPES_SQL,
    HOURLY_LISTING_COUNTS_SQL,
    LATEST_PER_KEY_SQL,
    LISTING_ENVELOPES_SQL,
    LISTING_SESSIONS_SQL,
    PRICE_CHANGE_EVENTS_SQL,
    REJECT_COUNTS_SQL,
    UPSERT_PROPERTIES_SQL,
)

STREAMING_SQL = {
    "read_listing_stream": LISTING_ENVELOPES_SQL,
    "stream_dedup_envelopes": DISTINCT_ENVELOPES_SQL,
    "stream_reject_counts": REJECT_COUNTS_SQL,
    "stream_hourly_listing_counts": HOURLY_LISTING_COUNTS_SQL,
    "stream_listing_sessions": LISTING_SESSIONS_SQL,
    "stream_price_change_alerts": PRICE_CHANGE_EVENTS_SQL,
    "consume_listing_stream": UPSERT_PROPERTIES_SQL,
    "write_property_stream": UPSERT_PROPERTIES_SQL,
    "rebuild_property_table": LATEST_PER_KEY_SQL,
}
