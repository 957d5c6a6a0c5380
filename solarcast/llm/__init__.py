"""Operators that prepare a text corpus for training language models.

A documents table has an integer `doc_id` column and a `text` column. Every operator processes texts
of any length without truncation, treats null text as empty, returns no rows for empty input and
tolerates extra columns with any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
