"""Preparation of text corpora for language-model training, as Spark jobs over documents.

The functions that run inside tasks are sent to the executors with the job, so these need
numpy, pyarrow and the tokenizer libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
