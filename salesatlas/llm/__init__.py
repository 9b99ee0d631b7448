"""Operators that turn web pages and documents into a training corpus for language models.

Nothing else in the library imports this package. Its array code is pickled by value and shipped
with each job, so executors need only `numpy`, `pandas` and `pyarrow`, as for the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
