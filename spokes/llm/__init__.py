"""Operators that prepare text for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text``, ``lang``, ``source``, ...) or a ``pages`` table; ``jobs`` holds
their ``(spark, data_dir)`` entries.  Unless a function says otherwise, a
null text counts as an empty one, a repeated row gives a repeated result
row, an empty table gives an empty result with the same columns, and
columns an operator doesn't need are ignored whatever their names.
"""
