"""Conversion analytics on Spark."""

import sys

from pyspark import cloudpickle

# Python workers get the library's functions with the job, so a cluster needs no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
