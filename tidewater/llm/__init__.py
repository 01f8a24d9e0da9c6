"""Operators that prepare text for training language models.

Every module holds one operator with a general interface, and a ``*_job``
function of ``(spark, data_dir)`` that applies it to a whole table.
"""
