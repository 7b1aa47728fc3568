"""DataFrame operators: page extraction, message handling, keyed upserts and model replies."""
