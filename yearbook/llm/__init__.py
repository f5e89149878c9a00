"""Text corpus preparation for language-model training: filtering, deduplication, mixing and output formats.

Operators take a DataFrame with `doc_id` and `text`, or with `page_id`, `url` and `html` for web pages. Operators that
compute metrics ignore all other columns. Those that return documents pass them through, regardless of their names.
Null text is treated as an empty string, text is never truncated, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
