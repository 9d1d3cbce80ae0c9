"""Inspection business rules as DataFrame transformations, independent of input and output paths."""
