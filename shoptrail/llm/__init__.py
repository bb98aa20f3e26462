"""Text corpus preparation for language model training: filtering, deduplication, tokenization and web archives.

Nothing else in the library imports this package.
"""
