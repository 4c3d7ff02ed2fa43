"""Names and defaults shared by the jobs."""

from __future__ import annotations

import datetime as _dt

# The seven daily measures of a station file, in file order.
MEASURES = [
    "evapotranspiration_mm",
    "rain_mm",
    "max_temp_c",
    "min_temp_c",
    "max_humidity_pct",
    "min_humidity_pct",
    "wind_speed_ms",
]

# The six measures a forecast predicts (evapotranspiration is not forecast).
FORECAST_MEASURES = MEASURES[1:]

# Footer lines of a monthly station file carry this text as station name.
FOOTER_NAME = "Totals:"

# Catalogue defaults: the month-of-year a live station must end in, the
# minimum number of months and the minimum coverage in percent.
AS_OF_MONTH = 10
MIN_MONTHS = 60
MIN_COVERAGE = 80.0

# Temporal split of the feature table: train < VAL_START <= val < TEST_START <= test.
VAL_START = _dt.date(2023, 1, 1)
TEST_START = _dt.date(2025, 1, 1)

# Interpolation reaches at most this many days from a known value.
GAP_LIMIT = 3

# Sliding training windows: input length and forecast horizon in rows.
SEQ_LEN = 60
HORIZON = 7

# Small constant added to a standard deviation before dividing by it.
STD_EPS = 1e-8
