"""Readers and writers: captured pages, message envelopes and the stored property table."""
