"""Validated job settings.  Defaults are those of the daily tower-readings job."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field


@dataclass(frozen=True)
class QualitySettings:
    """Row-rule range, further row rules, and the invalid-rate thresholds of the quality gate.

    ``extra_rules`` holds (code, SQL condition) pairs over the raw columns; a
    row for which the condition is true is rejected under the code.
    """

    signal_min: float = -140.0
    signal_max: float = -20.0
    warning_rate: float = 0.001
    failure_rate: float = 0.01
    check_duplicates: bool = True
    extra_rules: tuple[tuple[str, str], ...] = ()

    def __post_init__(self) -> None:
        if not self.signal_min < self.signal_max:
            raise ValueError("signal_min must be below signal_max")
        if not 0.0 <= self.warning_rate <= self.failure_rate <= 1.0:
            raise ValueError("thresholds must satisfy 0 <= warning_rate <= failure_rate <= 1")


@dataclass(frozen=True)
class AnomalySettings:
    """Seasonal baseline length, minimum history and robust-z threshold."""

    lookback_days: int = 28
    min_history: int = 7
    threshold: float = 6.0

    def __post_init__(self) -> None:
        if self.lookback_days < 1:
            raise ValueError("lookback_days must be at least 1")
        if not 1 <= self.min_history <= self.lookback_days:
            raise ValueError("min_history must lie between 1 and lookback_days")
        if not self.threshold > 0:
            raise ValueError("threshold must be positive")


@dataclass(frozen=True)
class Settings:
    """Settings of one pipeline deployment."""

    pipeline_id: str = "tower-kpi-medallion"
    file_prefix: str = "tower_metrics"
    quality: QualitySettings = field(default_factory=QualitySettings)
    anomaly: AnomalySettings = field(default_factory=AnomalySettings)

    def __post_init__(self) -> None:
        if not self.pipeline_id.strip():
            raise ValueError("pipeline_id must not be blank")
        if not self.file_prefix.strip():
            raise ValueError("file_prefix must not be blank")


def parse_processing_date(text: str) -> dt.date:
    """Parse an ISO ``YYYY-MM-DD`` processing date, rejecting other forms."""
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text or ""):
        raise ValueError(f"processing date must be YYYY-MM-DD, got {text!r}")
    return dt.date.fromisoformat(text)
