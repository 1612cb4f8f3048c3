"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- A document is a row with `doc_id` and `text` columns. Null text is treated as an empty string.
- `doc_id` may be null or duplicated. Rows with different text are distinct documents, and rows
  with the same id and text get the same result.
- Other columns are never read implicitly. When an operator passes its input columns through, any
  column it adds overwrites an existing column with the same name.
- Empty input produces an empty result with the usual schema.

Task functions are pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
