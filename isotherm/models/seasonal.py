"""An interpretable baseline: temperature as a linear function of location, season, time of day and year."""

from pyspark.sql import DataFrame

from isotherm.forecast.settings import DEFAULT_TARGET, Target
from isotherm.models.least_squares import LinearModel, Term
from isotherm.operators.readings import filter_valid_readings
from isotherm.operators.stations import get_stations_with_coordinates
from isotherm.sources.literal import create_small_dataframe


def seasonal_regression(
    temperatures: DataFrame, register: DataFrame, target: Target = DEFAULT_TARGET
) -> DataFrame:
    """Return the ordinary least squares ``coefficient`` of each ``term``, fitted on ``n_train`` historical readings.

    Location and year are centred on ``target``, so the intercept is the annual mean for the target location and year.
    """
    model = LinearModel(
        [
            Term("intercept"),
            Term("latitude", of_station=f"latitude - ({target.latitude}D)"),
            Term("longitude", of_station=f"longitude - ({target.longitude}D)"),
            Term("decade", of_day=f"(year(obs_date) - {target.day.year}) / 10"),
            Term("season_sin", of_day="season_sin"),
            Term("season_cos", of_day="season_cos"),
            Term("clock_sin", of_station="clock_sin"),
            Term("clock_cos", of_station="clock_cos"),
        ]
    )
    fit_result = model.fit(
        model.moments(
            filter_valid_readings(temperatures, period=target.history),
            get_stations_with_coordinates(register),
        )
    )
    rows = [
        (term, coefficient, fit_result.n_train)
        for term, coefficient in fit_result.coefficients.items()
    ]
    return create_small_dataframe(
        register.sparkSession, rows, "term string, coefficient double, n_train bigint"
    )
