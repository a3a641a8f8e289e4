"""Cluster telemetry on Spark: metrics, entity timelines, workload history, hosts, logs and keyed data."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
