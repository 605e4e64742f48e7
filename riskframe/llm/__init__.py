"""Text corpus preprocessing for language model training.

Operators expect documents with ``doc_id`` and ``text`` columns. They select required columns by
name and ignore the rest, so extra columns never collide with intermediate ones. Nothing else in
the library imports this package.
"""
