"""Readers and writers for the dump, the users table and the labelled corpus."""
