"""marketlake: market-data jobs on Spark DataFrames and Structured Streaming.

The library turns raw market feeds (coin feed responses, topic messages,
text-typed daily equity bars, intraday trade ticks and fetched minute bars)
into typed tables, per-ticker measures and publishable documents.

Layout:

* ``marketlake.functions``  Column -> Column helpers (parsing, time, JSON).
* ``marketlake.operators``  DataFrame -> DataFrame transforms.
* ``marketlake.sources``    readers and writers: tables, JSON files, topics,
  search indexes and the HTTP feed.
* ``marketlake.plans``      the batch jobs, each a function of
  ``(spark, table_dir)`` returning a DataFrame.
* ``marketlake.streaming``  the streaming jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (grouped pandas folds, the feed
# fetcher) are shipped by value, so executors need not have this package
# installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
