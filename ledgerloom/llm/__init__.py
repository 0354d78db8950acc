"""Text corpus preparation for language model training: cleaning, deduplication, tokenization and packing."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
