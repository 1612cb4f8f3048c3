"""Per-file helpers that run inside Spark tasks, for formats with no built-in reader or writer.

They are pickled by value with each task, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
