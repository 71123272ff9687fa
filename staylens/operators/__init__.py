"""Stateless DataFrame transformations with no hard-coded input paths."""
