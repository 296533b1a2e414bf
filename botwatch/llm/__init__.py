"""Operators that turn a corpus of documents into training data for language models.

A document table has an integer `doc_id` and a `text` column. Operators read only their documented
columns, so other columns may have any name. Each one documents how it handles nulls and duplicates.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
