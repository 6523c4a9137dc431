"""Text preparation for language-model training: deduplication, filtering, mixing and archiving.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns and return its rows with
result columns added. All other columns pass through unchanged, except that a result column
overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
