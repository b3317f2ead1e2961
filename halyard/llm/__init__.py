"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames.  The thin jobs of signature
``(spark, data_dir)`` that run them over whole tables are in
:mod:`halyard.llm.jobs`.  Nothing else in the library imports this package.
"""
