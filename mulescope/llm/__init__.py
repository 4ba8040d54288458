"""Text preprocessing operators for language model training. Not used by the other packages."""

import sys

from pyspark import cloudpickle

# Serialize this code with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
