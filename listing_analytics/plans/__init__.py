"""End-to-end jobs that publish tables and files."""
