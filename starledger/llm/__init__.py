"""Preparation of training text: duplicates, benchmark overlap, extraction, tokens, toxicity.

Every operator takes and returns DataFrames. Modules of this package travel with the tasks that
use them, so executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
