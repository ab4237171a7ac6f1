"""Text corpus preprocessing for language model training.

*Documents* are rows with an integer ``doc_id`` and a ``text``; other columns are passed through or ignored.
Operators that add columns overwrite existing columns of the same name. Nothing else in the library depends on
this package.
"""
