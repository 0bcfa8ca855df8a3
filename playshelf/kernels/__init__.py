"""Vectorized kernels that process one tile or batch of bounded size. Spark partitions the input and merges results.

These are the only functions that run in Python on executors. They are pickled by value with the task and
import nothing else from this library, so executors only need numpy and pyarrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
