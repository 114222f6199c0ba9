"""The few steps that run as Python inside tasks, on Arrow batches.

They import nothing else from the library and travel with each task, so executors need NumPy and
PyArrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
