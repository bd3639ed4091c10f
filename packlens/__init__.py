"""Spark jobs that classify bill-of-materials components and align leaflets with their narration."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle UDF helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
