"""Relational steps over DataFrames: groupings, joins, windows, rankings and row filters."""
