"""Preparing text corpora for language models: filtering, deduplication, search, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors can run its code without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
