"""Prepare text corpora for language model training: scoring, filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They scan it several
times, so it should be a materialised table. Intermediate results are written under ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
