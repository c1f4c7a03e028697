"""Operators for preparing language-model training text at scale.

Every operator takes and returns DataFrames and leaves the partitioning,
shuffles and retries to Spark.  Functions that run inside Python workers are
pickled by value, so a job can be started from any folder without installing
the package on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
