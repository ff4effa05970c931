"""Readers of the raw extracts and the warehouse's table storage."""
