"""Sensor telemetry analytics on Spark: fault detection, device health and alert history."""

import sys

from pyspark import cloudpickle

from millwatch.settings import DetectorSettings

__all__ = ["DetectorSettings"]

# Pickle the few functions that run in Python workers by value, so this package does not need to
# be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
