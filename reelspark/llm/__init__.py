"""Preparing text and vectors for language-model training.

Every operator takes DataFrames and returns DataFrames. Nothing else in the
library imports this package.
"""
