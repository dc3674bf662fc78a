"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and the packaged query that applies
it to the tables of one folder. Nothing else in the library imports this subpackage.
"""
