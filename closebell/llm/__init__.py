"""Text corpus preparation for language-model training: filter, deduplicate, sanitise, encode and shard.

Nothing else in the library depends on this package.
"""
