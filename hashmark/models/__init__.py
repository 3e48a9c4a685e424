"""Models for ratings, forecasts and draft plans.

Aggregation runs in Spark. NumPy only processes bounded-size blocks inside a task, or small
matrices sized by the number of features.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
