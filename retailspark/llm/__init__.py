"""Text and embedding preprocessing for language-model training.

Row-wise operators are column functions that read only their input column. Cross-row operators take
a DataFrame and the names of the columns to read, and return a new DataFrame with a narrow schema.
In both cases, extra input columns are safe regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
