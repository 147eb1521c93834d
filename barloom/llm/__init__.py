"""Operators that prepare text corpora for training language models.

Each takes and returns DataFrames. Documents have ``doc_id`` and ``text`` columns. Extra columns may have any name and
are ignored, or passed through by operators that return documents. Null text is treated as empty, and empty input
produces an empty result. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
