"""Operators that prepare a text corpus for training language models.

| Job | Module |
| --- | --- |
| Update token counts incrementally from signed deltas | `token_counts` |
| Encode and decode with byte-level BPE | `bpe` |
| Detect and redact PII | `pii` |
| Resample domains to target weights | `domains`, `mixing` |
| Search for nearest neighbours | `neighbours` |
| Find near-duplicate documents with a similarity join | `jaccard_join` |
| Write, normalize and read WARC files | `warc` |
| Filter out repetitive texts | `repetition` |
| Score text quality with a trained classifier | `quality` |
| Deduplicate passages across documents | `passages` |

The rest of `lendrank` does not depend on this package.
"""

import sys

from pyspark import cloudpickle

from lendrank import errors

# Pickle task code by value, so executors need this package's dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
