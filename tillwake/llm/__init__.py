"""Operators that prepare a text corpus for training language models.

Spark handles partitioning, joins and aggregation. Each task processes Arrow batches with NumPy.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
