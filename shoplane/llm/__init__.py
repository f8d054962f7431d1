"""Operators that prepare text corpora for language-model training.

Each module holds one operator, usable on any table with an id and a text
column, and the named job that applies it to ``documents``:

- ``quality``: rules that vote or abstain, weighed by learned accuracies
- ``licenses``: licence notices found by ordered signatures
- ``packing``: length buckets with the least padding, and batches inside them
- ``lines``: lines shared by many documents
- ``language``: language by hashed character n-grams
- ``winnowing``: positional document fingerprints
- ``sharding``: a reproducible shuffle with computable shard and slot
- ``url_filters``: captures judged by the block-list entries of their time
- ``simhash``: near-duplicate groups by fingerprint distance
- ``mixing``: source mixes with target weights
"""

import sys

from pyspark import cloudpickle

# Functions travel to Python workers by value, so a cluster needs no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
