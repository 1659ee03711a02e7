"""A trained forecasting model for comparison with the kernel forecast.

The model is a ridge regression on location, elevation, year and the annual and daily cycles, with interaction terms
for known climate effects: seasonal variation grows towards the poles, and daily variation is larger in summer. Each
station's mean residual is stored as its offset, shrunk towards 0 for stations with few readings.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.calendar import Period, month_of
from isotherm.models.least_squares import (
    LinearModel,
    Term,
    add_time_of_day_features,
    add_seasonal_features,
)
from isotherm.operators.joins import lookup_join
from isotherm.operators.readings import (
    get_time_column,
    filter_valid_readings,
    filter_valid_times,
)
from isotherm.operators.stations import get_stations_with_coordinates
from isotherm.sinks.folders import publishing
from isotherm.sources.literal import create_small_dataframe
from isotherm.workspace import checkpoint

_RIDGE_PENALTY = 1e-3
# Shrinkage strength: a station with this many readings gets half its mean residual as its offset.
_OFFSET_PRIOR_READINGS = 1000

# Clamp values so that a single outlier in the station register cannot distort the fit.
_SCALED_LATITUDE_SQL = "(greatest(-90, least(latitude, 90)) - 60) / 5"
_SCALED_LONGITUDE_SQL = "(greatest(-180, least(longitude, 180)) - 15) / 10"
_SCALED_ELEVATION_SQL = "greatest(-500, least(nvl(elevation, 0), 9000)) / 500"
_SEASONAL_FEATURES = ("season_sin", "season_cos")
_TIME_OF_DAY_FEATURES = ("clock_sin", "clock_cos")

CLIMATOLOGY = LinearModel(
    [
        Term("intercept"),
        Term("north", of_station=_SCALED_LATITUDE_SQL),
        Term("east", of_station=_SCALED_LONGITUDE_SQL),
        Term("height", of_station=_SCALED_ELEVATION_SQL),
        Term("height_unknown", of_station="double(elevation IS NULL)"),
        Term("decade", of_day="(year(obs_date) - 2000) / 10"),
        *(Term(season, of_day=season) for season in _SEASONAL_FEATURES),
        *(
            Term(time_of_day, of_station=time_of_day)
            for time_of_day in _TIME_OF_DAY_FEATURES
        ),
        *(
            Term(f"{season}_north", season, _SCALED_LATITUDE_SQL)
            for season in _SEASONAL_FEATURES
        ),
        *(
            Term(f"{season}_{time_of_day}", season, time_of_day)
            for season in _SEASONAL_FEATURES
            for time_of_day in _TIME_OF_DAY_FEATURES
        ),
    ]
)

_PARAMETERS_SCHEMA = "kind string, name string, value double"
_OFFSETS_SCHEMA = "station_id bigint, offset_c double"


@dataclass(frozen=True)
class TemperatureModel:
    """A fitted model and its ``monthly_means`` baseline (January first). Values are ``None`` without training data."""

    coefficients: dict[str, float | None]
    monthly_means: list[float | None]
    offsets: DataFrame

    @classmethod
    def train(
        cls, temperatures: DataFrame, register: DataFrame, period: Period
    ) -> Self:
        """Fit the coefficients, offsets and baseline in a single scan of the readings in ``period``."""
        readings = filter_valid_readings(temperatures, period=period)
        moments = checkpoint(
            CLIMATOLOGY.moments(
                readings,
                get_stations_with_coordinates(register, "elevation"),
                month_of(),
            )
        )
        coefficients = CLIMATOLOGY.fit(moments, _RIDGE_PENALTY).coefficients

        residual_sum = F.sum(F.col("total") - CLIMATOLOGY.predicted_total(coefficients))
        offsets = moments.groupBy("station_id").agg(
            (residual_sum / (F.sum("n") + _OFFSET_PRIOR_READINGS)).alias("offset_c")
        )
        means_by_month = dict(
            moments.rollup("month").agg(F.expr("sum(total) / sum(n)")).collect()
        )
        return cls(
            coefficients,
            [
                means_by_month.get(month, means_by_month.get(None))
                for month in range(1, 13)
            ],
            offsets,
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        rows = [
            ("coefficient", name, value) for name, value in self.coefficients.items()
        ]
        rows += [
            ("monthly_mean", f"{month:02d}", mean)
            for month, mean in enumerate(self.monthly_means, 1)
        ]
        spark = self.offsets.sparkSession
        with publishing(spark, path) as staging_path:
            self.offsets.write.parquet(f"{staging_path}/station_offsets")
            create_small_dataframe(spark, rows, _PARAMETERS_SCHEMA).coalesce(
                1
            ).write.parquet(f"{staging_path}/parameters")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        rows = sorted(
            spark.read.schema(_PARAMETERS_SCHEMA)
            .parquet(f"{path}/parameters")
            .collect()
        )
        return cls(
            {row.name: row.value for row in rows if row.kind == "coefficient"},
            [row.value for row in rows if row.kind == "monthly_mean"],
            spark.read.schema(_OFFSETS_SCHEMA).parquet(f"{path}/station_offsets"),
        )

    def predict(
        self, df: DataFrame, register: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Add ``baseline_c`` and ``predicted_c`` to rows with ``station_id``, ``obs_date`` and ``obs_sec``.

        A row may instead supply time-of-day features averaged over several times in a day to get their mean prediction.
        Rows for stations without coordinates are dropped by default; ``how="left"`` keeps them with a null prediction.
        """
        features_df = add_seasonal_features(
            df
            if _TIME_OF_DAY_FEATURES[0] in df.columns
            else add_time_of_day_features(df)
        )
        stations = checkpoint(
            get_stations_with_coordinates(register, "elevation").join(
                self.offsets, "station_id", "left"
            )
        )
        baselines = F.array(
            *(F.lit(mean).cast("double") for mean in self.monthly_means)
        )
        prediction = CLIMATOLOGY.prediction(self.coefficients) + F.zeroifnull(
            "offset_c"
        )
        return lookup_join(features_df, stations, ["station_id"], how).select(
            *df.columns,
            F.element_at(baselines, F.month("obs_date")).alias("baseline_c"),
            F.when(F.isnotnull("latitude"), prediction).alias("predicted_c"),
        )

    def evaluate(
        self, temperatures: DataFrame, register: DataFrame, period: Period
    ) -> DataFrame:
        """Return the mean reading ``actual_c``, baseline and prediction per station, date and time in ``period``."""
        group_keys = ["station_id", "obs_date", get_time_column(temperatures)]
        actual_df = (
            filter_valid_readings(temperatures, period=period)
            .groupBy(*group_keys)
            .agg(F.avg("temp_c").alias("actual_c"))
        )
        return self.predict(filter_valid_times(actual_df), register).select(
            *group_keys, "actual_c", "baseline_c", "predicted_c"
        )
