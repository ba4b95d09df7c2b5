"""Operators that prepare large text collections for training language models.

``jobs`` holds one function per job, taking ``(spark, base_dir)``; the other modules hold the
operators, which take and return DataFrames. Nothing else in the library imports this package.
"""
