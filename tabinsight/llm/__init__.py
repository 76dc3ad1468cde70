"""Text preprocessing for language-model training: filtering, deduplication, scoring, formatting and packing.

Nothing else in the library depends on this package.
"""
