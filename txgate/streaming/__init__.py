"""The streaming job, its monitors, and tools to replay a stored topic through them."""
