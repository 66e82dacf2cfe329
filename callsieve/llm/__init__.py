"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

A documents table has an integer ``doc_id`` column and a ``text`` column. Operators read only these
two, so additional columns never collide with their internal column names. See ``README.md`` in
this directory for details on each operator and the pipeline.
"""
