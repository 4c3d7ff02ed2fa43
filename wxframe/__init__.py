"""wxframe: Spark-native analytics for keyed daily weather-station series.

The package turns raw monthly station files into a clean daily table, builds
model-ready features, produces and scores simple forecasts, and serves the
monthly, annual and comparison views that a dashboard needs.  Every job is a
function from DataFrames to a DataFrame; nothing is collected to the driver.

Layout
------
``sources``    readers for raw station lines, site lists and station lists
``functions``  column-level helpers (number coercion, rounding, calendars)
``operators``  generic time-series and table operators (densify, interpolate,
               lags, rolling windows, upserts)
``plans``      the jobs themselves, one module per subject area
``streaming``  Structured Streaming versions of the ingest and alert jobs
"""

from wxframe.config import MEASURES, FORECAST_MEASURES

__all__ = ["MEASURES", "FORECAST_MEASURES"]
