"""The array arithmetic that the corpus operators run inside tasks.

These modules import nothing from the rest of the library and travel with each task, so executors
need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
