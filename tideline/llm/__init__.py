"""Operators that prepare a text corpus for training a language model.

Each operator takes a DataFrame with a text column and reads only the columns specified in its
arguments, so other columns can have any name. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
