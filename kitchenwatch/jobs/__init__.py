"""End-to-end batch jobs. Each takes an input and an output directory, and is safe to rerun."""
