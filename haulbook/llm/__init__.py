"""Operators that turn a text corpus into training data for language models.

Nothing else in Haulbook imports this subpackage. Its code is pickled by value and shipped with the tasks, so
executors need numpy, pyarrow, xxhash and the tokenizer libraries, but do not need Haulbook installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
