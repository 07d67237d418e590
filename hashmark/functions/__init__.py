"""Column expressions for football rules and for parsing JSON and free text."""
