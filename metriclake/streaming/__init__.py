"""Structured Streaming jobs: raw ingest from a landing folder and a continuously maintained hourly rollup."""
