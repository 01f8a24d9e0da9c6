"""Readers and writers for the landing zone."""
