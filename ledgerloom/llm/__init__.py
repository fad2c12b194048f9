"""Operators that prepare text corpora for language-model training.

Each module holds one operator (``DataFrame -> DataFrame``) and, at its end,
the job ``(spark, folder) -> DataFrame`` that applies it to a folder of tables.
"""
