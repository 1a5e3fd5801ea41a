"""Relational operators: ratings clean-up, similarity, top-k, CF, windows,
evaluation and factor models.  Each is a plain function over DataFrames."""
