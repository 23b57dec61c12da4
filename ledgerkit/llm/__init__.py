"""Text corpus preparation for language model training: filtering, deduplication, redaction, tokenization and archives.

Nothing else in the library depends on this package. Its task functions are pickled by value, so
executors need their third-party dependencies installed but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
