"""Detector thresholds and intervals that control when alerts fire."""

from __future__ import annotations

import math
from dataclasses import dataclass, fields

LONG_MAX = 2**63 - 1


@dataclass(frozen=True)
class DetectorSettings:
    """Detector configuration shared by all series, validated on construction.

    Attributes:
        window_millis: length of each reading's trailing window.
        overheat_threshold: values strictly above this are breaches, regardless of metric.
        overheat_consecutive: OVERHEAT fires on this many consecutive breaches.
        spike_std_devs: SPIKE fires this many standard deviations above the window mean.
        flatline_consecutive: FLATLINE fires on this many repeats (n repeats = n + 1 equal values).
        dropout_millis: a series is inactive once its last reading is older than this.
        dropout_sweep_millis: interval between sweeps for inactive series.
    """

    window_millis: int = 60_000
    overheat_threshold: float = 100.0
    overheat_consecutive: int = 3
    spike_std_devs: float = 4.0
    flatline_consecutive: int = 10
    dropout_millis: int = 30_000
    dropout_sweep_millis: int = 10_000

    def __post_init__(self) -> None:
        errors = []
        for field in fields(self):
            value = getattr(self, field.name)
            if isinstance(value, bool) or not isinstance(value, (int, float)):
                errors.append(f"{field.name} must be a number, not {value!r}")
            elif not math.isfinite(value):
                errors.append(f"{field.name} must be finite, not {value}")
            elif field.name != "overheat_threshold" and value <= 0:
                errors.append(f"{field.name} must be positive, not {value}")
            elif field.type == "int" and (
                not isinstance(value, int) or value > LONG_MAX
            ):
                errors.append(
                    f"{field.name} must be a 64-bit whole number, not {value}"
                )
        if errors:
            raise ValueError("; ".join(errors))


DEFAULT_SETTINGS = DetectorSettings()
