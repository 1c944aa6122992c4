"""Operators that prepare text for training language models.

A corpus is a DataFrame with the columns `doc_id` and `text`. See `README.md` in this folder.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
