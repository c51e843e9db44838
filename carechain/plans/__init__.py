"""Jobs (with writes and gates) and the catalog of named queries over a folder of tables."""
