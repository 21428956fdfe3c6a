"""Readers: the landing area, the retail tables and database tables."""
