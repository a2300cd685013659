"""DataFrame operators over the book tables: preparation, ledger, statements, operations and tax."""
