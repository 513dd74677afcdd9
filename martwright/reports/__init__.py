"""Reports on warehouse tables. Each takes stored or derived DataFrames and returns a DataFrame."""
