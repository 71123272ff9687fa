"""Text corpus preprocessing for language model training.

Each operator is a module of DataFrame functions, which ``jobs`` applies to the tables in a data
directory. Documents have an integer ``doc_id`` and a ``text`` column. Operators read only their
documented columns, and filters pass all other columns through, regardless of their names.

The rest of the library does not depend on this package.
"""
