"""Operators that prepare text for training language models.

Operators take and return DataFrames. Each reads only its documented columns, so other columns may
have any name. The rest of the library does not depend on this package.
"""
