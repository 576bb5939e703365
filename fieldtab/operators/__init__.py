"""DataFrame transformations; each takes and returns DataFrames and composes with ``df.transform``."""
