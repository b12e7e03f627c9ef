"""Linear models for many series at once. Spark aggregates the rows, and NumPy solves the resulting small systems."""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value, so executors need only NumPy, pandas and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
