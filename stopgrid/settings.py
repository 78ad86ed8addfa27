"""Study configuration: region, date ranges and holiday calendar."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day types as they appear in every table and report.
WORKING_DAY, SATURDAY, SUNDAY_OR_HOLIDAY = DAY_TYPES = (
    "ouvre",
    "samedi",
    "dimanche_ferie",
)


@dataclass(frozen=True)
class Region:
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def holds(self, latitude: Column, longitude: Column) -> Column:
        """Return whether the point is inside the bounding box; false for a null or NaN coordinate."""
        in_bounds = latitude.between(self.south, self.north) & longitude.between(
            self.west, self.east
        )
        return F.coalesce(in_bounds, F.lit(False))


@dataclass(frozen=True)
class DateRange:
    """A date range, inclusive at both ends."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range {self.first}..{self.last} ends before it starts"
            )

    @classmethod
    def of(cls, first: str, last: str) -> DateRange:
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def holds(self, column: str) -> Column:
        return F.col(column).between(self.first, self.last)


@dataclass(frozen=True)
class TrainingBlock:
    """A target date range for model training, and the earlier history range that supplies its profiles."""

    target: DateRange
    history: DateRange

    def __post_init__(self) -> None:
        if self.history.last >= self.target.first:
            raise ValueError(
                "a training block's history must end before its target dates start"
            )


@dataclass(frozen=True)
class Day:
    """Calendar attributes of a study date. ``day_index`` is the zero-based offset from the start of the window."""

    day_index: int
    service_date: date
    day_of_week: int
    is_holiday: bool
    is_bridge: bool
    is_vacation: bool
    day_type: str

    @property
    def is_normal(self) -> bool:
        return not (self.is_holiday or self.is_bridge or self.is_vacation)

    @property
    def is_normal_working_day(self) -> bool:
        return self.is_normal and self.day_type == WORKING_DAY


def day_type_of(day_of_week: int, is_holiday: bool = False) -> str:
    """Return the day type for ``day_of_week`` (Monday is 0). Holidays count as Sundays, even on a Saturday."""
    if is_holiday or day_of_week == 6:
        return SUNDAY_OR_HOLIDAY
    return SATURDAY if day_of_week == 5 else WORKING_DAY


def _parse_dates(*iso_dates: str) -> tuple[date, ...]:
    return tuple(map(date.fromisoformat, iso_dates))


# Cleaning flags stops outside a tight bounding box; the study filters stops with a slightly wider one.
CLEANING_REGION = Region(south=46.0, north=48.6, west=-2.4, east=0.5)
STUDY_REGION = Region(south=46.25, north=48.6, west=-2.7, east=0.95)


@dataclass(frozen=True)
class Study:
    """Parameters of the supply study. The defaults cover twelve complete weeks of spring 2025.

    ``test_start`` sets the forecast train/test split: earlier dates are used for training, the rest for testing.
    Training dates from ``recent_start`` onward represent the current timetable.
    """

    region: Region = STUDY_REGION
    window: DateRange = DateRange.of("2025-04-07", "2025-06-29")
    recent_start: date = date(2025, 5, 12)
    test_start: date = date(2025, 5, 26)
    # French public holidays, bridge days (working days between a holiday and a weekend), and school vacations.
    holidays: tuple[date, ...] = _parse_dates(
        "2025-04-21", "2025-05-01", "2025-05-08", "2025-05-29", "2025-06-09"
    )
    bridge_days: tuple[date, ...] = _parse_dates(
        "2025-05-02", "2025-05-09", "2025-05-30"
    )
    vacations: tuple[DateRange, ...] = (DateRange.of("2025-04-05", "2025-04-21"),)
    training_blocks: tuple[TrainingBlock, ...] = (
        TrainingBlock(
            DateRange.of("2025-04-28", "2025-05-11"),
            DateRange.of("2025-04-07", "2025-04-27"),
        ),
        TrainingBlock(
            DateRange.of("2025-05-12", "2025-05-25"),
            DateRange.of("2025-04-22", "2025-05-11"),
        ),
    )
    # Stop ID prefix of the national rail network, which extends far beyond the region.
    rail_prefix: str = "RAILZO"

    def __post_init__(self) -> None:
        if (
            not self.window.first
            <= self.recent_start
            < self.test_start
            <= self.window.last
        ):
            raise ValueError(
                "the recent dates and then the test dates must start inside the study window"
            )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Study:
        """Build a study from parsed JSON, with ISO dates and ranges as pairs. Missing keys use their defaults."""
        parsers = {
            "region": lambda bounds: Region(**bounds),
            "window": lambda pair: DateRange.of(*pair),
            "recent_start": date.fromisoformat,
            "test_start": date.fromisoformat,
            "holidays": lambda days: _parse_dates(*days),
            "bridge_days": lambda days: _parse_dates(*days),
            "vacations": lambda pairs: tuple(DateRange.of(*pair) for pair in pairs),
            "training_blocks": lambda blocks: tuple(
                TrainingBlock(
                    DateRange.of(*block["target"]), DateRange.of(*block["history"])
                )
                for block in blocks
            ),
            "rail_prefix": str,
        }
        if unknown_keys := sorted(set(config) - set(parsers)):
            raise ValueError(f"unknown study settings: {', '.join(unknown_keys)}")
        return cls(**{name: parsers[name](value) for name, value in config.items()})

    @property
    def training(self) -> DateRange:
        return DateRange(self.window.first, self.test_start - timedelta(days=1))

    @property
    def recent(self) -> DateRange:
        return DateRange(self.recent_start, self.training.last)

    @property
    def test(self) -> DateRange:
        return DateRange(self.test_start, self.window.last)

    @property
    def blocks(self) -> tuple[TrainingBlock, ...]:
        """The training blocks, once it is certain that a model learns something from them and sees no test date."""
        target_bounds = [
            day
            for block in self.training_blocks
            for day in (block.target.first, block.target.last)
        ]
        if not target_bounds or not all(day in self.training for day in target_bounds):
            raise ValueError(
                "the study needs training blocks whose targets lie within its training dates"
            )
        return self.training_blocks

    def days(self, date_range: DateRange | None = None) -> list[Day]:
        """Return the days in the study window, optionally filtered to ``date_range``."""
        days = map(self._day, range(len(self.window)))
        return [
            day for day in days if date_range is None or day.service_date in date_range
        ]

    def _day(self, index: int) -> Day:
        day = self.window.first + timedelta(days=index)
        return Day(
            day_index=index,
            service_date=day,
            day_of_week=day.weekday(),
            is_holiday=day in self.holidays,
            is_bridge=day in self.bridge_days,
            is_vacation=any(day in vacation for vacation in self.vacations),
            day_type=day_type_of(day.weekday(), day in self.holidays),
        )


DEFAULT_STUDY = Study()

# Default origin stop and service date for lookups and journeys.
MAIN_INTERCHANGE = "NAVIZEL:1"
TYPICAL_WORKING_DAY = date(2025, 5, 13)
