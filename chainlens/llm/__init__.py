"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface and a query function
`(spark, tables_dir) -> DataFrame` that applies it to a whole table:

- `perplexity`        counting rules and n-gram perplexity bands
- `shared_passages`   removal of long passages that occur more than once
- `toxicity`          toxic passages found by maximum-scoring segments
- `main_text`         article text of web pages by tag-path ratios
- `grouped_packing`   sequence packing by linear grouping
- `bpe_automaton`     byte-pair encoding with a compiled automaton
- `piece_encoding`    exact encoding with merge-type piece vocabularies
- `conversation_trie` shared beginnings of conversations
- `hard_negatives`    hard negatives for contrastive training
- `spot_signatures`   document fingerprints from stop-word anchored chains
- `simhash`           near-duplicate groups by Hamming distance
- `compression_quality` quality scores from compression dictionaries
- `token_matrix`      fixed-width token matrices for training
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
