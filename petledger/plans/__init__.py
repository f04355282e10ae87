"""Jobs: each builds one table as a DataFrame plan from a folder of input tables."""
