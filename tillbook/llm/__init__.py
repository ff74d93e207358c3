"""Text corpus preparation for language model training: filtering, deduplication, accounting and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
Operators that add columns preserve the other input columns and overwrite any with the same name as an output column.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
