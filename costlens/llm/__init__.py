"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` column and a ``text`` column. Nothing else in costlens
depends on this package.
"""

from pyspark import cloudpickle

import costlens

# Pickle the package by value so executors do not need costlens installed.
cloudpickle.register_pickle_by_value(costlens)
