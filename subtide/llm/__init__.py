"""Prepare a text corpus for language-model training: extract, identify, filter, deduplicate, mix and shard.

Functions in this package are pickled by value and shipped with each task, so executors need the
third-party dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
