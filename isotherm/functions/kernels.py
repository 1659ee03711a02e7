"""Kernel function used to weight readings in forecasts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def gaussian(distance: Column, bandwidth: float) -> Column:
    """Return the weight ``exp(-(distance / bandwidth)^2)``, which is 1 at zero distance and 1/e at one bandwidth."""
    return F.exp(-F.pow(distance / float(bandwidth), 2))
