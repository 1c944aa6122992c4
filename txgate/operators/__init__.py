"""Reusable DataFrame operators that are independent of any specific record type."""
