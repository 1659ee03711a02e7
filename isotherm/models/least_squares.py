"""Least squares regression of temperature, where each term is a date factor times a station and time-of-day factor.

This factorisation lets the normal equations be aggregated in two stages. Products of the date factors are summed per
station and time of day, which needs no join; the remaining factors are applied to that much smaller result. Only the
final square matrix, with one row per term, is collected to the driver.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.readings import get_time_column, filter_valid_times

# Singular values of the scaled normal equations below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Term:
    """A regression term defined as the product of two SQL expressions.

    ``of_day`` may use ``obs_date`` and seasonal features; ``of_station`` may use station and time-of-day features.
    """

    name: str
    of_day: str = "1D"
    of_station: str = "1D"


@dataclass(frozen=True)
class FitResult:
    """Fitted ``coefficients`` keyed by term name. All values are ``None`` if ``n_train`` is 0."""

    coefficients: dict[str, float | None]
    n_train: int


_CONSTANT_TERM = Term("constant")
_TARGET_TERM = Term("outcome", of_day="temp_c")


def add_seasonal_features(df: DataFrame) -> DataFrame:
    """Add the cyclical features ``season_sin`` and ``season_cos``, with a period of 365 days."""
    return _add_cyclical_features(df, "season", "dayofyear(obs_date) / 365")


def add_time_of_day_features(df: DataFrame) -> DataFrame:
    """Add the cyclical features ``clock_sin`` and ``clock_cos``, with a period of one day."""
    return _add_cyclical_features(df, "clock", "obs_sec / 86400")


def _add_cyclical_features(df: DataFrame, prefix: str, cycles_sql: str) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"{trig_fn}(2 * pi() * {cycles_sql}) AS {prefix}_{trig_fn}"
            for trig_fn in ("sin", "cos")
        ),
    )


class _FactorProducts:
    """Deduplicate SQL expressions and assign column names to them and their pairwise products."""

    def __init__(self, prefix: str, expressions: Iterable[str]):
        self._names = {
            sql: f"{prefix}{i}" for i, sql in enumerate(dict.fromkeys(expressions))
        }
        pairs = combinations_with_replacement(sorted(self._names.values()), 2)
        self.products = {
            f"{left}_{right}": f"{left} * {right}" for left, right in pairs
        }

    def add_to(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", *(f"{sql} AS {name}" for sql, name in self._names.items())
        )

    def product_name(self, left: str, right: str) -> str:
        return "_".join(sorted([self._names[left], self._names[right]]))


class LinearModel:
    """A model of temperature as a linear combination of ``terms``."""

    def __init__(self, terms: Sequence[Term]):
        self.terms = tuple(terms)
        self._of_day = _FactorProducts(
            "d", (term.of_day for term in (_CONSTANT_TERM, *terms, _TARGET_TERM))
        )
        self._of_station = _FactorProducts(
            "s", (term.of_station for term in (_CONSTANT_TERM, *terms))
        )

    def moments(
        self, readings: DataFrame, stations: DataFrame, *group_keys: Column
    ) -> DataFrame:
        """Compute sufficient statistics, including ``n`` and ``total``, per station, time of day and ``group_keys``."""
        sum_exprs = (
            F.expr(f"sum({product}) AS {name}")
            for name, product in self._of_day.products.items()
        )
        sums_df = (
            self._of_day.add_to(add_seasonal_features(readings))
            .groupBy("station_id", get_time_column(readings), *group_keys)
            .agg(F.count("*").alias("n"), F.sum("temp_c").alias("total"), *sum_exprs)
        )
        return add_time_of_day_features(filter_valid_times(sums_df)).join(
            stations, "station_id"
        )

    def fit(self, moments: DataFrame, ridge_penalty: float = 0.0) -> FitResult:
        """Solve for the coefficients. ``ridge_penalty`` is a per-reading L2 penalty on all terms except the first."""
        sum_exprs = (
            F.expr(f"sum(moment * {product}) AS {name}")
            for name, product in self._of_station.products.items()
        )
        stack_args = ", ".join(f"'{name}', {name}" for name in self._of_day.products)
        stack_sql = (
            f"stack({len(self._of_day.products)}, {stack_args}) AS (name, moment)"
        )
        unpivoted_df = self._of_station.add_to(moments).selectExpr("*", stack_sql)
        sums = {
            row.name: row
            for row in unpivoted_df.groupBy("name").agg(*sum_exprs).collect()
        }
        if not sums:
            return FitResult(dict.fromkeys(term.name for term in self.terms), 0)

        def get_product_sum(left: Term, right: Term) -> float:
            row = sums[self._moment(left, right)]
            return row[self._of_station.product_name(left.of_station, right.of_station)]

        n_train = int(get_product_sum(_CONSTANT_TERM, _CONSTANT_TERM))
        gram = (
            np.array(
                [
                    [get_product_sum(left, right) for right in self.terms]
                    for left in self.terms
                ]
            )
            / n_train
        )
        rhs = (
            np.array([get_product_sum(term, _TARGET_TERM) for term in self.terms])
            / n_train
        )
        solution = _solve_normal_equations(
            gram + ridge_penalty * np.diag([0.0] + [1.0] * (len(self.terms) - 1)), rhs
        )
        return FitResult(
            {term.name: float(value) for term, value in zip(self.terms, solution)},
            n_train,
        )

    def prediction(self, coefficients: dict[str, float | None]) -> Column:
        """Return the predicted temperature for a row with station columns and seasonal and time-of-day features."""
        return self._weighted_sum(coefficients, [term.of_day for term in self.terms])

    def predicted_total(self, coefficients: dict[str, float | None]) -> Column:
        """Return the sum of predicted temperatures for the readings aggregated into one row of :meth:`moments`."""
        return self._weighted_sum(
            coefficients, [self._moment(_CONSTANT_TERM, term) for term in self.terms]
        )

    def _weighted_sum(
        self, coefficients: dict[str, float | None], day_factors: list[str]
    ) -> Column:
        if None in coefficients.values():
            return F.lit(None).cast("double")
        pairs = zip(self.terms, day_factors)
        return F.expr(
            " + ".join(
                f"{coefficients[term.name]}D * ({term.of_station}) * ({day_factor})"
                for term, day_factor in pairs
            )
        )

    def _moment(self, left: Term, right: Term) -> str:
        return self._of_day.product_name(left.of_day, right.of_day)


def _solve_normal_equations(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return a least squares solution, even with collinear terms such as the coordinates of a single station."""
    scale = np.maximum(np.sqrt(np.diag(gram)), 1.0)
    return (
        np.linalg.lstsq(
            gram / np.outer(scale, scale), rhs / scale, rcond=_RANK_TOLERANCE
        )[0]
        / scale
    )
