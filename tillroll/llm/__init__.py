"""Prepare a text corpus for language-model training: profile, filter, deduplicate, decontaminate and mix.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and follows these rules:

* Texts are never truncated. A null text is treated as empty.
* Rows with a null ``doc_id`` cannot be referenced and are dropped.
* A ``doc_id`` identifies one text. Each operator documents how it handles duplicate rows.
* Extra columns are ignored, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
