"""Operators that turn a document corpus into training data: filtering,
near-duplicate removal, tokenising, packing, sharding and vector search.

Each module holds one operator with its general interface, and a thin job
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""
