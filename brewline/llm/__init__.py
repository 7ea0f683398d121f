"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- A *document* is a row with ``doc_id`` and ``text``. Null text is treated as an empty string.
- Operators read only the columns they specify, so extra columns never cause name collisions.
- Operators that report on documents return one row per input row, including duplicates.
  Operators prefixed with ``drop_`` return the remaining rows with all their columns.
- Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
