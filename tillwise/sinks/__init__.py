"""Writers of tables, extracts and reports."""
