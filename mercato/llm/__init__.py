"""Operators for building training data for language models: archives, shards,
de-duplication, classification, mixing, tokens and filters. Each module holds one
operator; :mod:`mercato.llm.corpus` applies them to whole corpus tables. Nothing else in
the library depends on this package."""

import sys

from pyspark import cloudpickle

# Python functions of this package travel to the executors with the job, so that those
# need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
