"""Product-review and social-mention analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers that run in tasks are serialized with them. Executors
# then need only PySpark and PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
