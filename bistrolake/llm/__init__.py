"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators take documents as rows with an
integer `doc_id` and a string `text`, and share these rules:

- Empty input produces an empty result with the usual schema.
- Texts are never truncated, regardless of length.
- Additional columns may have any name. An operator that returns the input's columns passes them
  through, except that an added column replaces an existing one of the same name.

Each operator's docstring describes how it handles nulls, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the library installed. Task code may
# therefore use other modules of this package, but nothing from the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
