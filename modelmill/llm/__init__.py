"""Text corpus preprocessing for language-model training: filtering, deduplication, redaction, tokenisation and packing.

Nothing else in the library depends on this subpackage.
"""
