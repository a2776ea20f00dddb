"""Text corpus preparation for language-model training: scoring, filtering, deduplication, mixing and packing.

Every operator takes and returns DataFrames. ``martloom.llm.queries`` applies each to the standard tables.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
