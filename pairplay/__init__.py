"""Record-linkage profiling and music recommendation on Apache Spark.

``pairplay.plans`` and ``pairplay.streaming`` contain the jobs, which take paths. ``pairplay.operators``
contains the DataFrame transformations they are built from, and ``pairplay.sources`` handles I/O.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
