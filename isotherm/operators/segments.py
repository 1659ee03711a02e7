"""Split many short series at their level shifts (change points), using binary segmentation."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.workspace import checkpoint

# The median absolute difference of two independent normal values, in standard deviations.
_MEDIAN_ABS_DIFF_SCALE = 0.954


@dataclass(frozen=True)
class ShiftTest:
    """Thresholds that a step change must meet to count as a level shift.

    ``min_score`` is the minimum squared ratio of the step to its standard error, as in the standard normal homogeneity
    test (Alexandersson 1986). ``min_noise`` is a noise floor that avoids inflated scores for series smooth by chance.
    """

    min_score: float = 20.0
    min_step: float = 0.5
    min_length: int = 3
    min_noise: float = 0.3


def segment_series(
    series: DataFrame, key: str, shift_test: ShiftTest = ShiftTest()
) -> DataFrame:
    """Add the segment's ``start`` position and mean ``level`` to each row of ``key``, ``position`` and ``value``.

    Each pass splits every segment at its most significant step, until none satisfies ``shift_test``; only series that
    were split enter the next pass. Windows span a whole series, so its length must be bounded (e.g. monthly data).
    """
    series_window = Window.partitionBy(key)
    abs_diff = F.abs(
        F.col("value") - F.lag("value").over(series_window.orderBy("position"))
    )
    noise = F.greatest(
        F.median("step").over(series_window) / _MEDIAN_ABS_DIFF_SCALE,
        F.lit(shift_test.min_noise),
    )
    series = series.withColumn("step", abs_diff).select(
        key,
        "position",
        "value",
        noise.alias("noise"),
        F.min("position").over(series_window).alias("start"),
    )
    pass_results = []
    while not (pass_results and series.isEmpty()):
        was_split = F.count_if("moved").over(series_window) > 0
        pass_results.append(
            checkpoint(
                _split_segments_once(
                    series.repartition(key), key, shift_test
                ).withColumn("was_cut", was_split)
            )
        )
        series = pass_results[-1].filter("was_cut")
    converged = reduce(DataFrame.unionByName, pass_results).filter("NOT was_cut")
    level = F.avg("value").over(Window.partitionBy(key, "start"))
    return converged.select(key, "position", "value", "start", level.alias("level"))


def _split_segments_once(
    series: DataFrame, key: str, shift_test: ShiftTest
) -> DataFrame:
    segment_window = Window.partitionBy(key, "start")
    preceding_window = segment_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    split_stats = series.withColumns(
        {
            "n_before": F.count("*").over(preceding_window),
            "sum_before": F.sum("value").over(preceding_window),
            "n": F.count("*").over(segment_window),
            "total": F.sum("value").over(segment_window),
        }
    ).withColumn(
        "step",
        F.expr(
            "try_divide(total - sum_before, n - n_before) - try_divide(sum_before, n_before)"
        ),
    )
    score = F.expr("pow(step / noise, 2) * n_before * (n - n_before) / n")
    is_shift = (
        (score >= shift_test.min_score)
        & (F.abs("step") >= shift_test.min_step)
        & (F.expr("least(n_before, n - n_before)") >= shift_test.min_length)
    )
    with_change_points = split_stats.withColumn(
        "cut", F.max_by("position", F.when(is_shift, score)).over(segment_window)
    )
    return with_change_points.selectExpr(
        key,
        "position",
        "value",
        "noise",
        "if(position >= cut, cut, start) AS start",
        "position >= cut AS moved",
    )
