"""Market trade analytics on Spark: stream feed data through a topic into tables, charts and models."""

import sys

from pyspark import cloudpickle

# Pickle executor-side Python helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
