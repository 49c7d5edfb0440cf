"""Operators that prepare text corpora for training: cleaning, deduplication, mixing, sharding.

Functions of this package that run in tasks are sent with their code, so executors need numpy and
pyarrow but no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
