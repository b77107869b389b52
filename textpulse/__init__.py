"""Spark batch and streaming jobs for sentiment and entity enrichment of forum posts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize functions that run in Python workers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
