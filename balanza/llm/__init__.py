"""Preparing text corpora for language-model training: duplicates, quality, mixing, tokens and search."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel by value: executors need numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
