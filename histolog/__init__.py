"""Process-mining event logs from the audit tables of a pathology laboratory."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Python functions travel with the job, so executors need not have this library installed.
register_pickle_by_value(sys.modules[__name__])
