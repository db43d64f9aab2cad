"""Preparing text corpora and vectors for training language models.

Each module holds one operation with a general interface; ``jobs`` applies them to
the tables ``documents``, ``embeddings`` and ``labels`` of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks are sent whole, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
