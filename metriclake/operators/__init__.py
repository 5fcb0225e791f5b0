"""Lazy DataFrame operators of the metrics engine, composable with ``DataFrame.transform``."""
