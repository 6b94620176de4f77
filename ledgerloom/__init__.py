"""Spark jobs that turn raw Bitcoin block files into tables, a property graph and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few functions that run in Python workers by value, so this package does not need to
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
