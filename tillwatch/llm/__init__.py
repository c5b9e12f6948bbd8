"""Preparing text corpora for language-model training, as Spark jobs.

Functions that run in Python workers travel with the job that uses them, so
executors need no copy of this package, only its third-party libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
