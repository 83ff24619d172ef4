"""Models trained on historical projects with Spark. Training is deterministic for a given input.

Code that runs in Python workers is pickled by value, so executors need NumPy and PyArrow, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
