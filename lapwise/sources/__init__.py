"""Input tables, page and file readers, persisted tables and working directories."""
