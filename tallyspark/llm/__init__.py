"""Operators that prepare text and vectors for training language models.

Functions of this package travel to Spark's Python workers by value, so that a
cluster needs this package on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
