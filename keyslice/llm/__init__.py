"""Text corpus preparation for language-model training: cleaning, scoring, mixing and sharding.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they all handle edge cases the same way:

- Each input row produces one output row, so empty input produces empty output.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- ``doc_id`` may be null or duplicated. Rows with the same ID and text get the same result.
- Other columns pass through, but are overwritten if they share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
