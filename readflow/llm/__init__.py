"""Prepare a text corpus for language-model training: filtering, deduplication, mixing, formatting and packing.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
  Words are compared without normalization. Null text is treated as an empty string.
- An operator reads only its documented input columns. If it passes other columns through, its output columns
  overwrite any with the same name, so input columns never cause name collisions.
"""
