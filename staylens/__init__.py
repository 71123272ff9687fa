"""Hotel booking and guest-feedback analytics on Spark.

The layers build on each other: ``functions`` (column expressions), ``sources`` (I/O and
storage), ``operators`` (DataFrame transformations), ``models`` (fitted state), and finally the
runnable jobs in ``plans`` and ``streaming``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers used in Python tasks by value, so executors need numpy and pyarrow but do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
