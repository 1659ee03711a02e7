"""The standardised precipitation index matches a reference gamma fit. The generated readings are synthetic."""

import math
import random
from collections import defaultdict
from statistics import NormalDist, fmean

import pytest

from isotherm.plans import climate
from tests.support import assert_same_rows, collect_rows, run_sql, write_network


def fit_gamma_shape(totals):
    """Estimate the gamma shape by ternary search on the likelihood, using the optimal scale for each shape."""
    log_mean_ratio = math.log(fmean(totals)) - fmean(map(math.log, totals))
    low, high = 1e-3, 1e6
    for _ in range(100):
        probes = [low * (high / low) ** fraction for fraction in (1 / 3, 2 / 3)]
        left_ll, right_ll = (
            shape * (math.log(shape) - 1 - log_mean_ratio) - math.lgamma(shape)
            for shape in probes
        )
        low, high = (probes[0], high) if left_ll < right_ll else (low, probes[1])
    return low


def compute_reference_index(total, samples):
    positive = [sample for sample in samples if sample]
    if len(set(positive)) < 10:
        return None
    shape = fit_gamma_shape(positive)
    x = shape * total / fmean(positive)
    cdf = (
        sum(
            math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
            for n in range(2000)
        )
        if x
        else 0
    )
    mixture_cdf = 1 - (1 - cdf) * len(positive) / len(samples)
    return max(
        -3.0, min(NormalDist().inv_cdf(max(1e-9, min(mixture_cdf, 1 - 1e-9))), 3.0)
    )


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory):
    """Winter totals from highly skewed to nearly constant, with dry years, an outlier and an incomplete month."""
    rng, readings = random.Random(71), []
    for station, shape in enumerate([0.08, 0.6, 3, 40, 150, 5000]):
        for year in range(1980, 1989 if station == 2 else 2010):
            total = rng.gammavariate(shape, 100 / shape) * (
                station != 1 or year % 4 > 0
            )
            total *= 9 if (station, year) == (3, 1999) else 1
            months = f"{year - 1}-12", f"{year}-01", f"{year}-02"
            days = [f"{month}-{day:02d}" for month in months for day in range(1, 26)]
            readings += [
                (station, day, None, total / 75, None) for day in days[year == 2005 :]
            ]
            readings.append((station, days[0], None, -1.0, None))
    folder = tmp_path_factory.mktemp("varied")
    return write_network(
        folder, precipitation_readings=readings[::2], gauge_readings=readings[1::2]
    )


@pytest.mark.parametrize(
    "network", ["varied_dir", "sample_dir", "awkward_dir", "empty_dir"]
)
def test_index_matches_maximum_likelihood_fit(spark, request, network):
    data_dir = request.getfixturevalue(network)
    totals = collect_rows(run_sql(climate.THREE_MONTH_TOTALS_SQL, data_dir))
    samples = defaultdict(list)
    for station, _, month, total, _ in totals:
        samples[station, month].append(total)
    expected = [
        (*row, compute_reference_index(row[3], samples[row[0], row[2]]))
        for row in totals
    ]
    assert_same_rows(
        climate.standardised_precipitation_index(spark, data_dir),
        expected,
        tolerance=0.003,
    )
