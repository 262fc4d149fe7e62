"""Operators that turn raw documents into training data for language models.

Nothing else in the library imports this package. Code that runs in Python tasks is pickled by value and shipped with
each task, so executors need numpy, pyarrow, xxhash, zstandard and tiktoken installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
