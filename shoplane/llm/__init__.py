"""Training-data preparation: cleaning, deduplicating, mixing and sharding text corpora."""

import sys

from pyspark import cloudpickle

# Python workers get this package's functions with the job, so a cluster needs no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
