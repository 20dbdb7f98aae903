"""Structured Streaming jobs (chart ingest, details upsert, weekly totals) and the refresh
job, batch or over a stream of fetched pages."""
