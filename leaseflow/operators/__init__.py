"""DataFrame transforms: each takes DataFrames and returns a lazy DataFrame."""
