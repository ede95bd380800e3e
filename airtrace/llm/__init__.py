"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames and, below it, the query that
applies the operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so that executors need
# no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
