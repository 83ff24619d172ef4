"""Text corpus preparation for language model training: cleaning, deduplication, scoring, mixing and encoding.

Functions that run in Python workers are pickled by value and shipped with their tasks, so executors
need the libraries those functions use, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
