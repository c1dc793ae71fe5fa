"""Operators that prepare a text corpus for training language models.

- ``main_text``: main content extraction and boilerplate removal for web pages.
- ``warc``, ``capture_index``: web archives and their globally sorted index.
- ``language``, ``quality``: classifiers trained on the corpus itself.
- ``near_duplicates``: near-duplicate document clustering.
- ``decontamination``: benchmark overlap detection.
- ``pii``: PII detection and masking.
- ``bpe``: BPE token encoding and decoding.
- ``sharding``: deterministic shuffling and sharding.
- ``top_k``: exact inner-product search over embeddings.

``queries`` applies each operator to a directory of tables. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
