"""Column-level helpers: exact money arithmetic, period predicates, text folding, row numbering."""
