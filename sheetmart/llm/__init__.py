"""Operators for preparing language-model training text: cleaning, deduplication, mixing, encoding.

Every operator takes a DataFrame and column names and returns a DataFrame, so it
runs on any table of texts or vectors.  ``jobs`` applies each one to the tables of
a folder.
"""

import sys

from pyspark import cloudpickle

# Executors get the functions of this package with each task and need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
