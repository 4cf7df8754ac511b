"""Reading stored tables and turning landed payloads into typed tables."""
