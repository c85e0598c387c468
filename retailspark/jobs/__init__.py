"""End-to-end jobs that read the inputs, write a directory of report tables and return the main table."""
