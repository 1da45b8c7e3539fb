"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface, and the job that applies it to a data folder.
Nothing else in the package imports this subpackage.
"""
