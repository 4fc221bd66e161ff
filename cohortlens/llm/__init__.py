"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames with a text column and returns a DataFrame;
``queries`` applies each of them to the tables of a data folder.  Functions
that run in Python workers are sent there by value, so executors need numpy and
pyarrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
