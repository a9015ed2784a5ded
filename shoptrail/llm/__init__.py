"""Text corpus preparation for language model training. Nothing else in the library depends on it.

Operators take DataFrames with fixed column names, such as an integer `doc_id` and `text`, and
ignore or pass through any other column, regardless of its name. Texts are never split or truncated,
so a task needs memory for a bounded chunk of rows plus its longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
