"""LLM corpus preparation: extraction, filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with a ``text`` column and, where documents are compared or
ordered, an integer ``doc_id``. Null text is treated as an empty string. Other columns pass through
unless an operator overwrites them with an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
