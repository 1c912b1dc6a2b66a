"""Ingestion of the publisher's files into shared storage, and profiling of landed files."""

import sys

from pyspark import cloudpickle

# This is the only package whose Python code runs on executors. Pickling it by value ships the code
# with each task, so the library does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
