"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with ``doc_id`` and ``text``, plus ``lang`` or ``source`` where documented.
Unless an operator states otherwise:

- It returns every input row, including duplicates, with its result columns added.
- A result column overwrites an input column of the same name. All other columns pass through unchanged.
- Null text is treated as an empty string, and a null language or source forms its own group.
- Empty input produces an empty result with the same output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
