"""End-to-end dataflows: monthly training and weekly stability monitoring."""
