"""Preparing text corpora for language-model training.

Each module holds one operator over a documents table (``doc_id``, ``text`` and
any other columns) and the query that applies it to the whole table.  Functions
that run in Python workers travel with the job by value, so executors need
numpy, pyarrow and the tokenizer libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
