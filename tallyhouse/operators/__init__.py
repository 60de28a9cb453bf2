"""DataFrame operators that stay distributed under heavy key skew."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
