"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Each operator has its
own module, which ends with a job that applies the operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
