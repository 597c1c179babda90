"""Reading input tables and saved files, and writing results."""
