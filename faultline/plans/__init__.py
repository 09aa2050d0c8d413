"""Whole jobs over the input tables, one function per named query."""
