"""Text preprocessing for language model training: scoring, filtering, deduplication, tokenization and packing.

Nothing else in Tillbook depends on this package. Its operators read only the columns listed in their
docstrings, so extra input columns never cause name collisions.
"""
