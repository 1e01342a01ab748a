"""Corpus preparation for language model training: cleaning, deduplication, mixing and encoding.

Unless documented otherwise, each operator takes rows with `doc_id` and `text` columns, treats null
text as empty, and returns one result per input row, including duplicates. Added columns overwrite
input columns of the same name, and all other input columns pass through.
"""

from snapdrift.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)
