"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. Its task functions are pickled by value, so
executors need numpy, pyarrow and xxhash, but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
