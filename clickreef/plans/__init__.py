"""Jobs: each binds operators to a folder of tables and returns a DataFrame."""
