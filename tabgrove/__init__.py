"""Binary classification on large tables with PySpark: load, encode, train, score and evaluate."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers ship with the job. Executors
# need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
