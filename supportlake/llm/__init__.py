"""Text-corpus preparation: tokenising, cleaning, deduplicating, sharding and packing documents.

Every operator takes DataFrames and returns DataFrames.  A column that an operator adds replaces an
input column of the same name; all other input columns pass through unless a docstring says otherwise.
"""
