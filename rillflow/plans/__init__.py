"""Batch plans over recorded tables: one function per query, ``(spark, tables_dir)``.

Each plan reads the recorded tables of ``tables_dir`` and returns a lazy
``DataFrame``; nothing is collected.  Live jobs in :mod:`rillflow.streaming`
run the same operators on streams.
"""
