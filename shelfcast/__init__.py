"""Retail promotion analytics and demand forecasting on Apache Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators``
transforms DataFrames, ``models`` fits and scores regressions, ``plans`` composes these into
batch jobs, ``streaming`` updates results incrementally, and ``queries`` offers standalone queries.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that executors do not need the package installed.
# Modules with pickled classes postpone annotation evaluation to avoid serializing annotated types.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
