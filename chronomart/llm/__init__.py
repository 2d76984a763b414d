"""Operators that prepare a text corpus for training a language model.

Documents are tables with an integer ``doc_id`` and a string ``text``; any other columns are
ignored, or passed through unchanged by operators that filter or rewrite documents. ``queries`` has
a built-in job for each operator. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
