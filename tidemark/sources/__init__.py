"""Sources: file and JDBC tables, split into the logical source tables a fleet exports."""
