"""Readers and writers for the paginated feed, CSV exchange, sorted exports and keyed tables."""
