"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame of documents with a ``text`` column and, in most cases, an integer ``doc_id``. Unless
its docstring says otherwise, it returns every input row once, with all of its columns, and follows these rules:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Ids and entire rows may be null or duplicated. Each row is treated as a separate document.
- An input column with the same name as an output column is overwritten; no other column names can collide.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
