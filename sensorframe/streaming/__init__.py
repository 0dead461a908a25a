"""Incrementally maintained tables and their streaming sources."""
