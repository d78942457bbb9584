"""Blotter: Spark jobs for spatial and temporal analysis of police incident records."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few Python helpers that run inside tasks, so this package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
