"""Text corpus preprocessing for language model training.

Every operator takes DataFrames and returns one. Documents have ``doc_id`` (long) and ``text``
columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
