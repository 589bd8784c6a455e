"""Corpus preprocessing for language-model training: filtering, deduplication and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
