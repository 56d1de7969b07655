"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames: toxicity and language
classification by compression, near-duplicate detection, benchmark
decontamination, source mixing, sharding, token files and their indexes, chat
rendering and vector search.  ``queries`` applies them to whole tables.

The modules are pickled by value, so executors need Spark and the listed Python
packages but no installed copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
