"""Generic DataFrame operators that take column names and have no inspection-specific logic."""
