"""College football scouting data on PySpark: from raw files to draft round forecasts."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy kernels are serialized with their tasks and executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
