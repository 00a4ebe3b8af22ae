"""Operations for preparing language-model training data.

The subpackage stands alone: nothing else in the library imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
