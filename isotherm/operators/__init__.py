"""Reusable DataFrame transformations shared by the reports, checks and forecasts."""
