"""The window grid: which windows are due at a clock time and which windows hold a timestamp.

Window ``k`` (from 0) spans ``[S + k*J, S + k*J + L]``; with ``bounds="half_open"`` the end is
excluded. ``S`` is cut down to a whole second, ``L`` (size) and ``J`` (jump) are whole seconds.
Window ``k`` is due once ``end + D <= as_of``. ``J == L`` gives tumbling windows, ``J < L`` sliding
windows (a row lands in several windows) and ``J > L`` gapped windows (rows between windows are
never emitted). All arithmetic is exact integer microseconds.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS = 1_000_000
UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)

# Duration units accepted in reader options, with their length in seconds.
UNIT_SECONDS = {
    "second": 1,
    "seconds": 1,
    "minute": 60,
    "minutes": 60,
    "hour": 3600,
    "hours": 3600,
}
BOUNDS = ("closed", "half_open")

_DURATION = re.compile(r"^\s*(-?\d+)\s+([A-Za-z]+)\s*$")


def parse_duration(text: str) -> int:
    """Parse ``'<integer> <unit>'`` into seconds; unit is second(s), minute(s) or hour(s), any case."""
    if text is None:
        raise ValueError("duration is missing")
    m = _DURATION.match(str(text))
    if not m:
        raise ValueError(f"duration {text!r} is not '<integer> <unit>'")
    unit = m.group(2).lower()
    if unit not in UNIT_SECONDS:
        raise ValueError(f"duration {text!r} has unknown unit {unit!r}")
    return int(m.group(1)) * UNIT_SECONDS[unit]


def to_micros(value) -> int:
    """Epoch microseconds of a datetime (naive means UTC), a date string or an int (already micros)."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    delta = value - EPOCH
    return (delta.days * 86_400 + delta.seconds) * MICROS + delta.microseconds


def from_micros(us: int) -> dt.datetime:
    """UTC datetime of epoch microseconds."""
    return EPOCH + dt.timedelta(microseconds=us)


def start_from_epoch_ms(ms: int) -> int:
    """Grid start in micros from an epoch-millisecond option, cut down to the whole second."""
    ms = int(ms)
    if ms < 0:
        raise ValueError(f"start time {ms} is negative")
    return (ms // 1000) * MICROS


def floor_div(a: Column, b: int) -> Column:
    """Floor division of a long column by a positive constant (SQL ``div`` rounds toward zero)."""
    bl = F.lit(int(b)).cast("long")
    return F.call_function("div", a.cast("long") - F.pmod(a.cast("long"), bl), bl)


def micros_of(col: Column, dtype: T.DataType | None = None) -> Column:
    """Epoch microseconds of a timestamp column (``timestamp_ntz`` is read as UTC wall time)."""
    if isinstance(dtype, T.TimestampNTZType):
        # Built from the fields shown, since a cast to ``timestamp`` would go through the session's zone.
        minutes = F.unix_date(col.cast("date")).cast("long") * 1440 + F.hour(col) * 60 + F.minute(col)
        return minutes * 60 * MICROS + (F.extract(F.lit("SECOND"), col) * MICROS).cast("long")
    return F.unix_micros(col)


@dataclass(frozen=True)
class WindowGrid:
    """A window grid: start ``start_us`` (epoch micros, whole second), size, jump and delay in seconds."""

    start_us: int
    size_s: int
    jump_s: int
    delay_s: int = 300
    bounds: str = "closed"

    def __post_init__(self):
        if self.start_us < 0:
            raise ValueError("grid start is negative")
        if self.start_us % MICROS:
            raise ValueError("grid start must be a whole second")
        if self.size_s <= 0:
            raise ValueError("window size must be positive")
        if self.jump_s <= 0:
            raise ValueError("window jump must be positive")
        if self.delay_s < 0:
            raise ValueError("delay must not be negative")
        if self.bounds not in BOUNDS:
            raise ValueError(f"bounds must be one of {BOUNDS}, not {self.bounds!r}")

    @classmethod
    def of(cls, start, size_s: int, jump_s: int | None = None, delay_s: int = 300,
           bounds: str = "closed") -> "WindowGrid":
        """Grid from a start datetime (or epoch micros), cut down to the whole second."""
        us = to_micros(start)
        return cls(us - us % MICROS, int(size_s), int(jump_s if jump_s is not None else size_s),
                   int(delay_s), bounds)

    @classmethod
    def from_options(cls, start_time=None, window_size=None, window_jump=None, delay=None,
                     bounds=None, now=None) -> "WindowGrid":
        """Grid from reader options as typed: durations as text, start as epoch milliseconds.

        Missing options take the defaults: size 1 minute, jump equal to the size, delay 5 minutes,
        closed bounds, and the clock ``now`` as start.
        """
        size = parse_duration(window_size) if window_size is not None else 60
        jump = parse_duration(window_jump) if window_jump is not None else size
        dly = parse_duration(delay) if delay is not None else 300
        bnd = (bounds or "closed").strip().lower()
        if start_time is None:
            start_us = to_micros(now if now is not None else dt.datetime.now(UTC))
            start_us -= start_us % MICROS
        else:
            text = str(start_time).strip()
            if not re.fullmatch(r"-?\d+", text):
                raise ValueError(f"start time {start_time!r} is not epoch milliseconds")
            start_us = start_from_epoch_ms(int(text))
        return cls(start_us, size, jump, dly, bnd)

    # ---- window bounds -------------------------------------------------------------------
    @property
    def size_us(self) -> int:
        return self.size_s * MICROS

    @property
    def jump_us(self) -> int:
        return self.jump_s * MICROS

    @property
    def delay_us(self) -> int:
        return self.delay_s * MICROS

    def window_start_us(self, k: int) -> int:
        return self.start_us + k * self.jump_us

    def window_end_us(self, k: int) -> int:
        return self.window_start_us(k) + self.size_us

    def window_start(self, k: int) -> dt.datetime:
        return from_micros(self.window_start_us(k))

    def window_end(self, k: int) -> dt.datetime:
        return from_micros(self.window_end_us(k))

    def due_windows(self, as_of) -> int:
        """Number of windows due at ``as_of``: windows ``0 .. n-1`` have ``end + D <= as_of``."""
        room = to_micros(as_of) - self.delay_us - self.size_us - self.start_us
        return max(0, room // self.jump_us + 1)

    def window_start_col(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + k.cast("long") * F.lit(self.jump_us))

    def window_day_col(self, k: Column) -> Column:
        """UTC calendar date of a window's start, independent of the session time zone."""
        us = F.lit(self.start_us) + k.cast("long") * F.lit(self.jump_us)
        return F.date_from_unix_date(F.call_function("div", us, F.lit(86_400 * MICROS)).cast("int"))

    def window_end_col(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us + self.size_us) + k.cast("long") * F.lit(self.jump_us))

    def time_span(self, first: int, last: int) -> tuple[dt.datetime, dt.datetime]:
        """Smallest closed time range holding windows ``first .. last``, for a pushed-down filter."""
        return self.window_start(first), self.window_end(last)

    # ---- membership ----------------------------------------------------------------------
    def window_range(self, ts_us: Column) -> tuple[Column, Column]:
        """Uncapped first and last window holding a timestamp (first > last: none; NULL: none)."""
        d = ts_us - F.lit(self.start_us)
        lo_num = d - F.lit(self.size_us)
        if self.bounds == "closed":
            k_lo = -floor_div(-lo_num, self.jump_us)  # ceil((d - L) / J)
        else:
            k_lo = floor_div(lo_num, self.jump_us) + F.lit(1)
        k_hi = floor_div(d, self.jump_us)
        return k_lo, k_hi

    def covering_windows(self, ts_us: Column, first, last) -> tuple[Column, Column]:
        """First and last window holding the timestamp, limited to ``first .. last`` (ints or columns)."""
        k_lo, k_hi = self.window_range(ts_us)
        first_c = first if isinstance(first, Column) else F.lit(int(first))
        last_c = last if isinstance(last, Column) else F.lit(int(last))
        return F.greatest(k_lo, first_c), F.least(k_hi, last_c)


