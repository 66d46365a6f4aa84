"""Battery-cycler time series on Spark: assembly, export, audit and ageing analysis."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the NumPy and Arrow kernels by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
