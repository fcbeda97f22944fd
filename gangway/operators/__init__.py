"""Reusable DataFrame operators that are independent of the passenger schema."""
