"""Operators that turn raw documents and web pages into training data for language models.

Documents must have `doc_id` (bigint) and `text` (string) columns. All operators follow these rules:

- Each input row produces one output row, so an empty input produces an empty output.
- Null text is treated as empty. Ids may be null or duplicated; each operator documents how it
  handles ties.
- Other columns pass through regardless of their names, except that an output column overwrites an
  input column of the same name (case-insensitive).
- Text is never truncated. A task needs enough memory for a few megabytes of text or for the
  longest single text, whichever is larger.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
