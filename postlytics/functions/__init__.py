"""Column expressions shared by batch and streaming plans."""
