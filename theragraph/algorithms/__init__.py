"""Iterative graph algorithms over link DataFrames with `src` and `dst` columns."""

import sys

from pyspark import cloudpickle

# Serialize task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
