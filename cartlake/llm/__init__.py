"""Prepare text corpora for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Each input row produces one output row, including duplicate rows and rows with duplicate or null IDs.
- Empty input produces an empty DataFrame with the usual output schema.
- Other columns are never read. When input columns are passed through, output columns overwrite any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
