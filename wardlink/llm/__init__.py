"""Text preprocessing operators for LLM training. The rest of wardlink does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
