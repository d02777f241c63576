"""Operators that prepare text collections for training language models.

Every operator takes DataFrames and returns DataFrames.  The package sends itself to the
Python workers of a session, so nothing has to be installed there beyond its dependencies.
"""
