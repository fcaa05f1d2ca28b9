"""Operators that prepare text corpora for training language models.

=====================  ==========================================================================
``quality``            grade documents by ordinal regression on hashed text
``line_dedup``         deduplicate runs of lines using winnowing
``substring_dedup``    deduplicate passages using relative Lempel-Ziv parsing
``near_dedup``         cluster near-duplicates using one-permutation MinHash
``decontamination``    find benchmark passages using a positional inverted index
``secret_scan``        find credentials using a trigram index
``pseudonyms``         replace personal data with keyed, format-preserving pseudonyms
``licenses``           detect licence text using template automata
``mixing``             pack sources into blocks and mix them to target weights
``vector_search``      exact top-k search, pruned by segment statistics
=====================  ==========================================================================

A document table has an integer ``doc_id`` and a ``text`` column. All operators follow the
conventions below, and each documents how it handles null ids and null or empty texts.

* A document is identified by its id and text. Rows that share both are one document and get the
  same result. Different texts with the same id are different documents, ordered by text hash.
* Texts are processed whole. A task's memory use scales only with its longest text.
* Extra columns pass through, except that an output column replaces one of the same name.
* An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
