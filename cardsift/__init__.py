"""Card-transaction screening on Apache Spark.

Transactions are published to a topic, screened by an amount rule and a random forest, archived to a
data lake partitioned by hour, and used to retrain the model. See the README for an overview of the jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers that run inside tasks by value, so executors need NumPy and
# PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
