"""Writers: file folders, catalog tables, JDBC, shared working folders."""
