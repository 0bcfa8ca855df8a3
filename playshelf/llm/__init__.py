"""Operators that turn crawled pages and documents into training data for language models.

Each module implements one operator, and ``queries`` applies them to the tables in a directory. Unless documented
otherwise, operators handle edge cases as follows:

- Rows with a null id are dropped. Null text is treated as empty, and a null language or source is its own group.
- Texts are never truncated.
- Only an operator's documented input columns are read, so extra columns never cause name collisions.
- Empty input produces an empty result with the usual schema.

Executor-side code is pickled by value and shipped with the tasks, so executors need only the third-party packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
