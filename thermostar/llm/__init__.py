"""Operators that prepare large text collections for language-model training.

Each module holds one operator over a DataFrame of documents (or
conversations); ``queries`` applies them to the tables of a data folder.
"""
import sys

from pyspark.cloudpickle import register_pickle_by_value

# Tasks carry the functions of this package with them, so executors need only the third-party libraries.
register_pickle_by_value(sys.modules[__name__])
