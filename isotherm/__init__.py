"""Climate reports, data quality checks and temperature forecasts for weather-station networks, on Spark."""

__version__ = "0.1.0"
