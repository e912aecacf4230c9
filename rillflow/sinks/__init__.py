"""Writers for the jobs' targets: JSON files, lake tables, JDBC databases, Doris."""
