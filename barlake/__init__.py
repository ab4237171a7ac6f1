"""A Spark warehouse for daily stock prices.

A *bar* is one symbol's prices and volume on one trading day. Bars are loaded into a raw table
(*Bronze*), cleaned (*Silver*), transformed into technical indicators (*Gold*) and published to a data lake.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize the NumPy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
