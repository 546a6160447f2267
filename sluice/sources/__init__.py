"""Readers: typed tables, CSV and JSON files, object listings, JDBC and paged REST."""
