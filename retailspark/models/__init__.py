"""Forecasters, classifiers and clustering.

Single decision trees and boosting over a full table use Spark ML. Forests, and models that Spark ML does not
provide, aggregate statistics over all rows in iterative passes. A daily time series is bounded in length by
its date range, so it is fitted in a single task using the helpers in ``kernels``.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy, pandas and Arrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
