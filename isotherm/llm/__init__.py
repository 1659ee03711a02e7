"""Prepare text for training language models: filter, deduplicate, redact, mix and pack a corpus.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
