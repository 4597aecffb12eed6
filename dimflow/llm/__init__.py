"""Preparation of text corpora for training: deduplication, filtering, mixing and packing.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, all operators follow these conventions:

- Every row is a document, even if its ID is null or duplicated. Null text is treated as empty.
- Texts are never split. Tasks process size-bounded slices, or a single text if it is larger.
- Other columns pass through, unless overwritten by an output column of the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
