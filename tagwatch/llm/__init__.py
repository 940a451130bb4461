"""Preparing text, pages and vectors for language-model training, as Spark jobs."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# The functions that run in Python workers travel with the job, so executors need no copy of this package.
register_pickle_by_value(sys.modules[__name__])
