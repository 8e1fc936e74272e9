"""Operators for preparing language-model training data from documents and web pages."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Python functions travel with the job, so executors need not have this library installed.
register_pickle_by_value(sys.modules[__name__])
