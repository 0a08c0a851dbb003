"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; `jobs` applies them to the
corpus tables (`documents`, `embeddings`, `conversations`, `labels`).

Functions that run in tasks travel with the job, so executors need the
third-party packages but no copy of this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
