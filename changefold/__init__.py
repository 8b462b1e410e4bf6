"""Changelog analytics on Spark: keyed upsert/delete topics turned into current
tables, per-user page-view histories, framed Avro records and report lines, in
batch and with Structured Streaming."""
