"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function over DataFrames with its own
parameters, and a short job function of (spark, data_dir) that applies it to
the whole ``documents`` table of a folder.
"""
