"""Corpus preparation for language-model training, one operator per module."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with each job: executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
