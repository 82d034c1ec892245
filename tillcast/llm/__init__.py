"""Operators that turn a table of documents into training data for language models.

They read `doc_id` and `text`, and some also `source` or `lang`. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
