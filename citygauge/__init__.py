"""Monitoring and analytics for a city's gas, heat, drain, water and bridge sensors, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so the package does not need to
# be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
