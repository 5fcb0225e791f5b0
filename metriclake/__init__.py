"""Spark-native engine for validated, incrementally maintained time-series metrics.

Daily batches of raw readings are checked, kept as raw history with lineage,
validated by explainable row rules, resolved to the latest version per business
key, rolled up hourly and daily, reconciled against their source rows and
scored for anomalies against a seasonal median/MAD baseline.  Every step is a
lazy DataFrame transformation; only sinks and jobs trigger Spark actions.
"""

from metriclake.settings import AnomalySettings, QualitySettings, Settings

__all__ = ["AnomalySettings", "QualitySettings", "Settings"]
__version__ = "0.1.0"
