"""Column expressions for strings, timestamps, JSON, encryption and packed binary values."""
