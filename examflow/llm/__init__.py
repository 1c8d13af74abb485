"""Operators that turn a table of documents into language-model training data.

Each module holds one operator as DataFrame -> DataFrame functions, and the job
that applies it to the ``documents`` table of a dataset folder.
"""
