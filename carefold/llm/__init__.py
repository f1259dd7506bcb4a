"""Preparing text for language-model training: one module per operation.

Every operator takes DataFrames and returns DataFrames.  Columns an operator
adds replace input columns of the same name; all other columns pass through.
"""
