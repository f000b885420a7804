"""Operators for preparing language-model training data from tables of documents and web pages.

Near-duplicate joins, benchmark decontamination, quality rules, language identification,
licence scans, tokenization, token counting, token files, archive conversion and sharding.
Each module holds one operator with its own interface; ``queries`` applies them to whole
tables. Functions that run inside tasks are shipped to the executors by value, so the
executors need only the public libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
