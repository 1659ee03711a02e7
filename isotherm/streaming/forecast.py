"""A streaming forecast that updates incrementally as historical readings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.forecast.explain import station_kernels
from isotherm.forecast.point import hourly_forecast
from isotherm.forecast.settings import (
    DEFAULT_BANDWIDTHS,
    DEFAULT_TARGET,
    Bandwidths,
    Target,
)
from isotherm.forecast.tallies import aggregate_readings
from isotherm.functions.calendar import date_literal
from isotherm.operators.joins import lookup_join
from isotherm.operators.readings import filter_valid_readings, filter_valid_times
from isotherm.sources.literal import create_small_dataframe
from isotherm.streaming.base import StreamJob
from isotherm.workspace import checkpoint


class ForecastRefresh(StreamJob):
    """Refresh the sum-kernel and product-kernel forecasts for one target after every micro-batch.

    The state is one aggregate per time of day, so at most 86,400 rows, and earlier batches are never reread. It is
    specific to the target, the bandwidths and the register: changing any of them requires a new folder.
    """

    SCHEMA = "target_hour int, n_history bigint, sum_c double, product_c double"
    KEYS = ("target_hour",)

    def start(
        self,
        temperatures: DataFrame,
        register: DataFrame,
        target: Target = DEFAULT_TARGET,
        bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
    ) -> StreamingQuery:
        stations = checkpoint(station_kernels(register, target, bandwidths).dropna())
        history = lookup_join(
            filter_valid_times(
                filter_valid_readings(temperatures, period=target.history)
            ),
            stations,
            ["station_id"],
        )
        time_of_day_aggregates = aggregate_readings(
            history,
            [bandwidths.season_kernel(date_literal(target.day)), F.col("k_dist")],
            "obs_sec",
        )

        def publish_forecast(aggregates: DataFrame) -> None:
            self.table.replace_all(hourly_forecast(aggregates, target, bandwidths))

        if not self.table.exists():
            placeholder_rows = [(hour, 0, None, None) for hour in target.hours]
            self.table.replace_all(
                create_small_dataframe(self._spark, placeholder_rows, self.SCHEMA)
            )
        return self._run(time_of_day_aggregates, "complete", publish_forecast)
