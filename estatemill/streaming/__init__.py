"""Structured Streaming jobs: keeping the property table current from the listing topic."""
