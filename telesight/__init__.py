"""telesight: viewing and search analytics for a pay-TV service, built on Spark.

The package turns raw viewing logs (daily JSON files) and search logs (daily
Parquet files) into per-customer profiles, monthly search interests, keyword
genres and interest-shift reports.  Every transform is a lazy
``DataFrame -> DataFrame`` function; reading and publishing live in
``telesight.sources`` and ``telesight.plans``.
"""

import sys

from pyspark import cloudpickle

# Python code that runs inside Spark tasks (pandas UDFs, mapInPandas) is shipped
# to the workers by value, so the package works on executors where it is not
# installed or not on the path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["vocab"]
