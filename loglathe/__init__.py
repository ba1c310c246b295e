"""Spark jobs for logs, message topics, search indexes and keyed tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so the package only needs to be
# installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
