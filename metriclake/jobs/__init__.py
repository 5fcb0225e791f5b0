"""Composite jobs: raw ingest, Silver, both rollups, monitoring and the daily run.

Jobs take the input DataFrames, the output :class:`~metriclake.sources.sinks.Layout`,
the run id and the run clock as arguments, trigger the actions, and write
their audit rows.  Each step is repeatable: rerunning a run id replaces what
that run wrote.
"""
