"""Lyricmill: Spark jobs that build a lyrics corpus, features and genre models from artist lists."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions that run in Python workers are serialized with their
# tasks and the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
