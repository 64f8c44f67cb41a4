"""Writers: keyed landing tables, hourly archives, topics, text, cells, documents and JDBC."""
