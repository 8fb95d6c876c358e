"""Generic relational operators on DataFrames.

Column names are parameters, so each operator serves several tables.
"""
