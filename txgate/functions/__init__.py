"""Column expressions for time, JSON and text. All are independent of the session time zone."""
