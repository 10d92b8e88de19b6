"""Operators that prepare text corpora for training language models.

Every operator takes and returns Spark DataFrames; :mod:`parcelscope.llm.queries`
holds the runnable jobs over the stored tables.
"""
