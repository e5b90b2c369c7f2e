"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

Nothing else in the library depends on this package.
"""
