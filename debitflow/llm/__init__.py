"""Operators for preparing language-model training text.

Every operator takes and returns DataFrames; ``queries`` holds one
``(spark, source_dir)`` function per ready-made query.
"""
