"""Structured Streaming jobs over landed weather API responses.

Landed responses arrive as Parquet files ``(request_id, city_query, status,
body, fetched_at)`` in a landing folder.  Every job keeps its progress in a
checkpoint folder, so it can be stopped and restarted (or run with
``availableNow`` triggers as a series of incremental batch runs) without
losing or double-counting a response.
"""
