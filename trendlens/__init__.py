"""trendlens: Spark-native analytics over trending-video exports.

The library turns raw trending records (CSV exports or their text columns)
into typed video rows, builds channel, daily and category summaries, looks
channels up by name or pattern, forecasts channel views for every channel in
one distributed pass, and serves logged API requests as batch or streaming
jobs.  Every operator takes and returns lazy DataFrames; only the jobs in
``trendlens.plans`` and ``trendlens.streaming`` run actions or write tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the library's own functions to Python workers by value, so pandas
# UDFs run on executors where the package is not installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
