"""Writers: run snapshots, versioned tables, CSV/JSON objects and JDBC transfers."""
