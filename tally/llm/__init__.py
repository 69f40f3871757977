"""Operators that prepare text, page and vector tables for training language
models. Nothing else in the library imports this subpackage."""
