"""Readers for the raw collections, the JSON export parser and the table store."""
