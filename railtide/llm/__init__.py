"""Text corpus preparation for language models: scoring, deduplication, search, tokenization and web archives.

The operators take and return DataFrames. ``queries`` applies each to a folder of tables.
"""
