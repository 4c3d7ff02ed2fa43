"""Preparing text corpora for training language models.

Every module holds one operator on DataFrames; :mod:`wxframe.llm.jobs` applies
them to a folder of stored tables.
"""
