"""Plyhouse: chess game archives on Spark, from compressed PGN dumps to reports and outcome models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the helpers that run in Python workers are serialized with their tasks. Executors
# need NumPy, PyArrow and zstandard, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
