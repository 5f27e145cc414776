"""Prepare text corpora for language-model training: filtering, deduplication and tokenization.

Operators read a table of ``doc_id`` and ``text``. Unless documented otherwise, null text is treated
as empty, each input row gets its own result even if it is a duplicate or its id is null, other
columns are ignored regardless of name, and an empty table produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
