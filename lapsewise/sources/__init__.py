"""Reading and writing: the raw feed, CSV export lines, tables, JDBC and exports."""
