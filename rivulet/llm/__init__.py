"""Operators that prepare text corpora for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions and a
``run_<name>(spark, folder)`` job that applies it to the tables in ``folder``.
"""
