"""Default periods, thresholds and bands for the reports."""

from datetime import date

from isotherm.functions.calendar import Period

CLIMATE_PERIOD = Period.years(1950, 2014)
MEANS_PERIOD = Period.years(1960, 2014)
REGION_PERIOD = Period.years(1993, 2016)
RANKING_PERIOD = Period.strictly_between(date(1950, 1, 1), date(2014, 1, 1))
FIRST_COUNTED_YEAR = 1951

WARM_C = 10.0
HOT_BAND_C = (25.0, 30.0)
WET_BAND_MM = (100.0, 200.0)
