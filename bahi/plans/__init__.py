"""Jobs: each reads a folder of book tables and runs one operator with its parameters."""
