"""Corpus preparation for language model training: cleaning, deduplication, mixing, tokenization and packing.

Operators take DataFrames. A corpus has the columns `doc_id` (long) and `text`, plus `source` for mixing. Other
columns are never read, regardless of name: operators that report on documents drop them, and operators that
return documents pass them through unchanged. Null text is treated as empty, and empty input produces empty
output. Nothing else in the library depends on this package.
"""
