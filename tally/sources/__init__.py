"""Readers: input tables, file sets with paths, lines, typed text and CSV lines, JDBC."""
