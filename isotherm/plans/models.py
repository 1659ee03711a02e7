"""Plans that fit regression and clustering models to the archive."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.forecast.settings import DEFAULT_TARGET
from isotherm.functions.calendar import Period
from isotherm.models.learned import TemperatureModel
from isotherm.models.regions import cluster_climate_regions
from isotherm.models.seasonal import seasonal_regression
from isotherm.plans import sql
from isotherm.sources import tables
from isotherm.workspace import resolve_output_folder


def fit_seasonal_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of temperature on location, season, time of day and year, and return its coefficients."""
    return seasonal_regression(
        tables.temperatures(spark, data_dir), tables.register(spark, data_dir)
    )


def learned_temperature_forecast(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train on readings before 5 November 2013, save the model to ``output``, and predict the held-out readings."""
    temperatures = tables.temperatures(spark, data_dir)
    register = tables.register(spark, data_dir)
    model_path = resolve_output_folder(spark, output, "temperature-model")
    TemperatureModel.train(temperatures, register, DEFAULT_TARGET.history).save(
        model_path
    )
    return TemperatureModel.load(spark, model_path).evaluate(
        temperatures, register, Period(first=DEFAULT_TARGET.day)
    )


HELD_OUT_READINGS_SQL = f"""
SELECT station_id, obs_date, obs_time, actual_c,
       coalesce(usual, (SELECT avg(temp_c) FROM {sql.HISTORY})) AS baseline_c
FROM (SELECT station_id, obs_date, obs_time, month, avg(temp_c) AS actual_c
      FROM {sql.USABLE_READINGS} WHERE obs_date >= DATE '2013-11-05' GROUP BY ALL)
LEFT JOIN (SELECT month, avg(temp_c) AS usual FROM {sql.HISTORY} GROUP BY ALL) USING (month)
"""


def cluster_station_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four climate regions by mean winter and summer temperature."""
    return cluster_climate_regions(tables.temperatures(spark, data_dir))


STATION_CLIMATES_SQL = f"""
SELECT station_id, avg(temp_c) FILTER (month IN (12, 1, 2)) AS winter_c,
       avg(temp_c) FILTER (month IN (6, 7, 8)) AS summer_c
FROM {sql.STATION_TEMPERATURES} GROUP BY ALL HAVING winter_c + summer_c IS NOT NULL
"""
