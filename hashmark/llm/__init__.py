"""Operators that turn a raw text corpus into training data for a language model.

Nothing else in hashmark imports this package. Its operators follow these conventions:

- A corpus is a DataFrame with ``doc_id`` and ``text``. Other columns are never read, so their names
  cannot collide with internal columns. Filters pass them through unchanged; reports drop them.
- Null text is treated as empty. Rows with a null id cannot be reported on and are dropped.
- Empty input produces an empty result with the usual schema.
- Documents are processed whole. Task memory scales with the longest document, not corpus size.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need hashmark installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
