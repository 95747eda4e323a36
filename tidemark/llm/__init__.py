"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and a ``*_query``
function of ``(spark, tables_dir)`` that applies it to a whole table.
"""
