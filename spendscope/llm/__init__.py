"""Preparation of text corpora for language-model training: filtering, deduplication, scoring and packing.

Operators take a DataFrame with a string column ``text`` and, where documents are compared, an integer ``doc_id``.
They return the input rows with result columns added, overwriting any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
