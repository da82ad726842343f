"""Prepare a text corpus for training: filtering, deduplication, mixing, tokenization, sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
share the following edge-case handling, and each documents anything specific to it:

- Null text is treated as an empty string, and empty input produces empty output.
- IDs should be unique. Rows with the same ID and text get the same result. Rows that share only
  the ID are distinct documents, and neither is ordered before the other.
- Other columns may have any name and are passed through. A column added by an operator replaces
  any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
