"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and the ``run_*`` job that applies
it to the tables of a folder. The rest of the library does not depend on them.
"""
