"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its NumPy helpers are pickled by value with
the tasks that use them, so executors need NumPy and PyArrow but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
