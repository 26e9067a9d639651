"""Generic DataFrame transformations that are independent of the retail schema.

All operators handle data skew: the rows of a hot key are never collected in a single task.
Temporary columns start with an underscore, so input columns should not.
"""
