"""Climate risk metrics: heating and growing degree days, drought indicators and precipitation return levels."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.climate.daily import WET_DAY_THRESHOLD_MM
from isotherm.functions.calendar import month_of, year_of
from isotherm.functions.distributions import (
    gamma_cdf,
    estimate_gamma_shape,
    normal_quantile,
)
from isotherm.functions.fields import finite_or_null
from isotherm.operators.readings import (
    filter_above,
    date_or_null,
    filter_with_station_id,
    filter_valid_readings,
)
from isotherm.operators.summaries import (
    STATION_DAY_KEY,
    compute_daily_totals,
    find_consecutive_day_runs,
    round_for_comparison,
)


def degree_days(
    temperatures: DataFrame, heating_base_c: float = 17.0, growing_base_c: float = 5.0
) -> DataFrame:
    """Compute degree days below ``heating_base_c`` and above ``growing_base_c`` per station and year.

    Both use daily means and cover only the ``n_days`` observed days, so only compare years with similar coverage.
    """
    daily_means = (
        filter_valid_readings(temperatures)
        .groupBy(*STATION_DAY_KEY)
        .agg(F.avg("temp_c").alias("mean"))
    )
    return daily_means.groupBy("station_id", year_of()).agg(
        F.count("*").alias("n_days"),
        F.sum(F.greatest(heating_base_c - F.col("mean"), F.lit(0.0))).alias(
            "heating_degree_days"
        ),
        F.sum(F.greatest(F.col("mean") - growing_base_c, F.lit(0.0))).alias(
            "growing_degree_days"
        ),
    )


def dry_spells(precipitation: DataFrame, min_days: int = 10) -> DataFrame:
    """Find each station's runs of at least ``min_days`` consecutive observed dry days, with precipitation totals."""
    dry_days = compute_daily_totals(precipitation).filter(
        round_for_comparison(F.col("precip_mm")) < WET_DAY_THRESHOLD_MM
    )
    return find_consecutive_day_runs(
        dry_days, min_days, F.sum("precip_mm").alias("precip_mm")
    )


def precipitation_index(
    precipitation: DataFrame, months: int = 3, min_days: int = 25, min_totals: int = 10
) -> DataFrame:
    """Compute the standardised precipitation index over rolling windows of ``months`` months (McKee et al. 1993).

    Each month needs at least ``min_days`` observed days. A gamma distribution is fitted to the station's ``n_years``
    windows ending in the same calendar month, and each ``total_mm`` is converted through its CDF to a z-score clipped
    to the range -3 (dry) to 3 (wet). ``spi`` is null if there are fewer than ``min_totals`` distinct positive totals.
    """
    monthly_totals = (
        compute_daily_totals(
            filter_above(precipitation, 0.0, "precip_mm", inclusive=True)
        )
        .repartition("station_id")
        .groupBy("station_id", year_of(), month_of())
        .agg(F.count("*").alias("n_days"), F.sum("precip_mm").alias("mm"))
        .filter(F.col("n_days") >= min_days)
    )
    rolling_window = (
        Window.partitionBy("station_id")
        .orderBy(F.expr("year * 12 + month"))
        .rangeBetween(1 - months, 0)
    )
    total_if_complete = F.when(
        F.count("*").over(rolling_window) == months,
        round_for_comparison(F.sum("mm").over(rolling_window)),
    )
    rolling_totals = monthly_totals.withColumn("total_mm", total_if_complete).filter(
        "total_mm IS NOT NULL"
    )

    month_window = Window.partitionBy("station_id", "month")
    positive_total = F.nullif("total_mm", F.lit(0.0))
    with_stats = rolling_totals.withColumns(
        {
            "n_years": F.count("*").over(month_window),
            "dry_share": F.avg(positive_total.isNull().cast("double")).over(
                month_window
            ),
            "variety": F.size(F.collect_set(positive_total).over(month_window)),
            "ratio": positive_total / F.avg(positive_total).over(month_window),
        }
    )
    # Every term is non-negative in this form, which keeps it numerically stable when the totals are nearly equal.
    fitted = with_stats.withColumn(
        "shape",
        estimate_gamma_shape(F.avg(F.expr("ratio - 1 - ln(ratio)")).over(month_window)),
    )
    cdf = gamma_cdf(F.col("shape"), F.expr("shape * zeroifnull(ratio)"))
    ranked = fitted.withColumn(
        "rank", F.col("dry_share") + (1 - F.col("dry_share")) * cdf
    )
    clipped = F.greatest(
        F.least(normal_quantile(F.col("rank")), F.lit(3.0)), F.lit(-3.0)
    )
    spi = F.when(F.col("variety") >= min_totals, clipped).alias("spi")
    return ranked.select("station_id", "year", "month", "total_mm", "n_years", spi)


def return_levels(
    precipitation: DataFrame,
    return_periods: Sequence[int] = (10, 50),
    min_days: int = 330,
    min_years: int = 5,
) -> DataFrame:
    """Estimate each station's daily precipitation return level for each of ``return_periods`` (in years).

    A Gumbel distribution is fitted to the station's annual maxima by the method of moments. An incomplete year may be
    missing its true maximum, so only years with at least ``min_days`` observed days are used. Levels are null if fewer
    than ``min_years`` years qualify. The result also includes ``n_years_seen`` and ``n_years_used``.
    """
    readings = filter_with_station_id(precipitation).withColumn(
        "obs_date", date_or_null(precipitation)
    )
    daily_totals = readings.groupBy(*STATION_DAY_KEY).agg(
        F.sum(finite_or_null("precip_mm")).alias("mm")
    )
    annual_stats = daily_totals.groupBy("station_id", year_of()).agg(
        F.expr("count_if(obs_date IS NOT NULL AND mm IS NOT NULL) AS n_days"),
        F.max("mm").alias("mm"),
    )
    annual_max = F.when(F.col("n_days") >= max(min_days, 1), F.col("mm"))

    def estimate_return_level(period: int) -> Column:
        frequency_factor = (
            -math.sqrt(6)
            / math.pi
            * (np.euler_gamma + math.log(math.log(period / (period - 1))))
        )
        estimate = F.avg(annual_max) + frequency_factor * F.stddev_samp(annual_max)
        return F.when(F.count(annual_max) >= min_years, estimate).alias(
            f"once_in_{period}_years_mm"
        )

    year_counts = F.count_if(F.col("n_days") > 0).alias("n_years_seen"), F.count(
        annual_max
    ).alias("n_years_used")
    return annual_stats.groupBy("station_id").agg(
        *year_counts, *map(estimate_return_level, return_periods)
    )
