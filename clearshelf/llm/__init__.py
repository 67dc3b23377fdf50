"""Operators that prepare a corpus of documents for training language models.

They take DataFrames with a ``text`` column and, where documents are compared, an integer ``doc_id``.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
