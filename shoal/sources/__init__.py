"""Reading source files, loading the raw tables and storing tables."""
