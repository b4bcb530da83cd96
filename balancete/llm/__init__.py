"""Operators that prepare text for training language models.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column.
Columns added by an operator overwrite input columns of the same name; all others are preserved.
Texts are never truncated, and empty input produces an empty result.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
