"""Ingest exchange trades from a feed into a topic, lake and curated table for analysis on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize the NumPy kernels with the tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
