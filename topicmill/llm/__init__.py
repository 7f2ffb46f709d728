"""Prepare text corpora for language-model training.

Each operator has its own module and takes documents with ``doc_id`` and ``text`` columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
