"""Operators that turn a raw text corpus into training data for language models.

A corpus is any DataFrame with an orderable `doc_id` column and a string `text` column. Operators read only their
documented columns, so extra columns can have any name. Unless documented otherwise, null text is treated as an
empty string, every input row produces one output row (including duplicates and rows with null IDs), and empty
input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party dependencies, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
