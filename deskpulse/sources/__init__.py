"""Sources: stored tables, decoded workbooks, the department map and JDBC."""
