"""Reading exported tables and raw payloads, and writing result tables."""
