"""larder: Spark jobs for segmenting food products and watching the pods that run them.

The package is a set of ``DataFrame -> DataFrame`` operators plus the jobs built
from them:

* ``larder.sources``   reading and writing tables (CSV export lines, JDBC, Parquet).
* ``larder.functions`` column expressions shared by the operators.
* ``larder.operators`` the operators themselves: cleaning, features, clustering,
  time-series analysis of metric samples, product and pod reports.
* ``larder.plans``     named jobs that read a folder of tables and return a result.
* ``larder.streaming`` Structured Streaming versions of the sample jobs.

Functions that run inside Python workers are pickled by value, so a job can be
started from any folder without installing the package on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
