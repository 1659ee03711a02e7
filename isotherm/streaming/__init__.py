"""Streaming reports that update incrementally as readings arrive.

Corrections can arrive decades late, so no stream uses a watermark or drops late data. The state store holds at most
one row per station and day, or per station and time of day; individual readings that must be retained are written to
tables instead. Every job can be stopped and restarted on the same folder without losing or double-counting a row.
"""
