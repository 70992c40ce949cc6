"""Feed scans, named tables, snapshots and JDBC delivery."""
