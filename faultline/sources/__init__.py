"""Readers for the broker topics and the server inventory."""
