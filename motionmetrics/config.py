"""Metric parameters.

Two parameter sets are in use for the same metric: the published tables
(80% of a 99.9th-percentile top speed) and the library workflow (75% of a
99.5th-percentile top speed).  Both are instances of one frozen config so
every operator takes its numbers from a single place.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

BALL_ID = "ball"
ALIVE = "alive"


@dataclass(frozen=True)
class HsrConfig:
    """Parameters of the high-speed-run metric."""

    frame_rate_hz: int = 25
    min_duration_sec: float = 1.0
    speed_cap_kmh: float = 45.0
    vmax_percentile: float = 99.9
    relative_threshold: float = 0.80
    min_trusted_frames: int = 250
    absolute_threshold_kmh: float = 20.0
    round_threshold: bool = False

    @property
    def min_run_frames(self) -> int:
        # A run must last at least the minimum duration; fractional frames truncate.
        return int(self.min_duration_sec * self.frame_rate_hz)

    @property
    def kmh_per_metre_frame(self) -> float:
        # One metre per frame at the frame rate, in km/h (25 Hz gives 90).
        return self.frame_rate_hz * 3.6

    def with_threshold(self, pct: float) -> "HsrConfig":
        return replace(self, relative_threshold=pct)


PUBLISHED = HsrConfig()
LIBRARY = HsrConfig(vmax_percentile=99.5, relative_threshold=0.75)

# Share of top speed a run's peak must reach in the dashboard views.
DASHBOARD_PCT = 0.85

# Dashboard default selection: every team, these position groups, this many games.
DEFAULT_GROUPS = ("GK", "DEF", "MID", "FWD")
DEFAULT_MIN_GAMES = 2

# Relative thresholds of the threshold sweep, in percent of top speed.
SWEEP_PCTS = tuple(range(60, 96, 5))
