"""A player who walks along a course, for the tests (all rows are made up for the tests)."""

from __future__ import annotations

from motionmetrics.schemas import TRACKING

# Metres per frame that floats hold exactly, and what they are in km/h at 25 frames a second.
STROLL, JOG, STRIDE, SPRINT, DASH = 0.0625, 0.15625, 0.234375, 0.3125, 0.375
KMH = 90.0


class Course:
    """Positions of one player, leg by leg; every leg goes on from where the last one ended.

    Legs alternate between along and across the pitch, so speeds come from
    both coordinates.
    """

    def __init__(self, player: str, game: str = "901", team: str = "reds", frame: int = 100, period: int = 1):
        self.player, self.game, self.team, self.frame, self.period = player, game, team, frame, period
        self.x, self.y, self.across = -20.0, 4.0, False
        self.rows: list[tuple] = []
        self._stand()

    def _stand(self) -> None:
        self.rows.append((self.game, self.frame, self.period, self.frame * 40, "alive", self.team, self.team, self.player,
                          self.x, self.y, 0.0))

    def leg(self, frames: int, step: float) -> "Course":
        """Move ``step`` metres in each of the next frames; returns to the middle so coordinates stay small."""
        for _ in range(frames):
            self.frame += 1
            if self.across:
                self.y += step if self.y < 0 else -step
            else:
                self.x += step if self.x < 0 else -step
            self._stand()
        self.across = not self.across
        return self

    def pause(self, frames: int) -> "Course":
        """Out of view for some frames."""
        self.frame += frames
        return self

    def half_time(self) -> "Course":
        """The next frames belong to the next period."""
        self.period += 1
        return self


def frames_df(spark, *courses):
    """The rows of courses, or ready rows, as a frame table."""
    return spark.createDataFrame([r for c in courses for r in (c.rows if isinstance(c, Course) else c)], TRACKING)
