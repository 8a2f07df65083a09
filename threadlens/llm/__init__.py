"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries`` applies
them to the tables of a source folder with production settings.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the Spark job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
