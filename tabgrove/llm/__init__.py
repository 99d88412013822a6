"""Operators that turn a document corpus into training data for language models.

The operators accept any DataFrame with `doc_id` (integer) and `text` columns. Null text is treated
as empty, and invalid UTF-8 sequences as U+FFFD. Offsets are zero-based code point positions, and
end offsets are exclusive. Nothing else in the library imports this subpackage.
"""
