"""Typed scans of the book tables, versioned table writes and file exports."""
