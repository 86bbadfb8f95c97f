"""Text corpus preparation for language-model training: filter, deduplicate, tokenize, pack, shard.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors need NumPy and Arrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
