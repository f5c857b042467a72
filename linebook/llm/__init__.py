"""Operators that prepare a text corpus for training language models.

Documents are passed as a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise:

- Operators add their result columns and return every input row, including duplicates and rows with a null id.
  Input columns with the same name as a result column are overwritten; all others pass through, regardless of name.
- Null text is treated as an empty string, and each text is always processed in full.
- Empty input produces an empty result with the same output schema.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
