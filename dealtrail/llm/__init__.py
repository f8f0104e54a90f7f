"""Text preprocessing for language-model training: extraction, filtering, deduplication and mixing.

Operators take documents with `doc_id` and `text` columns. Some also require a site or `source`.
Unless an operator documents otherwise:

- Null text is treated as empty, and a null site or source forms its own group.
- Ids may be null or duplicated. Each input row gets an output row, and identical rows get
  identical results.
- Texts are never truncated. Empty input produces empty output.
- Added columns overwrite input columns of the same name. All other columns are preserved.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
