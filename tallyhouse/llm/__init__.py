"""Operators that prepare a text corpus for training language models.

Input documents have an integer `doc_id` column and a `text` column. Both may contain nulls or duplicates,
and additional columns with any name are allowed. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
