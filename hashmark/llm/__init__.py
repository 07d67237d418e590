"""Text corpus preprocessing for language model training.

Each module implements one operator as DataFrame functions; ``jobs`` runs them on a data directory.
Nothing else in the library depends on this package.

Document operators require ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as an empty string.
- A document's key is the combination of its ID and text. Rows that match on both are duplicates
  and get the same result; rows that share only the ID are distinct documents.
- Where order matters, documents are sorted by ID ascending with nulls last, and ties are broken
  by a hash of the text.
- Other columns may have any name. They are passed through or dropped, as documented by each
  operator, and are overwritten only by an output column of the same name.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
