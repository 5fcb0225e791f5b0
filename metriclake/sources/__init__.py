"""Readers of the stored datasets and of the landing folder, and the table sinks."""
