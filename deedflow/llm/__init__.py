"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, an operator reads only ``doc_id`` and ``text`` and returns one row per input row. Other
columns are ignored regardless of their names. ``doc_id`` is only passed through, so it may be null or duplicated. Null
text is treated as an empty string, text is never truncated, and an empty input produces an empty result.

Nothing else in deedflow imports this package.
"""
