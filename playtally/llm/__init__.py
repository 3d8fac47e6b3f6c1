"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenisation and search.

Documents are rows with `doc_id` and `text` columns. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's helpers into task closures so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
