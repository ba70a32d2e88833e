"""Parameters of one warehouse load."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from hearthmart.functions.dates import as_date, as_timestamp


@dataclass(frozen=True)
class LoadParams:
    """What one load extracts and how it dates facts.

    ``load_date`` names the batch; rows with ``since <= updated_at < until`` are extracted
    (``since`` defaults to the load date, ``until`` to no bound). ``run_ts`` stamps quarantine rows
    and refreshed rows; ``valid_from`` of history versions is its date. ``date_basis`` dates facts by
    the load date (``'load'``, the incremental default) or by the meeting date (``'service'``, for
    backfills). The calendar covers ``calendar_start..calendar_end`` inclusive. Dimensions are stored
    in buckets of about ``bucket_rows``, the least that a load rewrites.
    """

    load_date: dt.date
    since: dt.datetime | None = None
    until: dt.datetime | None = None
    run_ts: dt.datetime | None = None
    calendar_start: dt.date = dt.date(2018, 1, 1)
    calendar_end: dt.date = dt.date(2030, 1, 1)
    date_basis: str = "load"
    bucket_rows: int = 1_000_000

    def __post_init__(self):
        object.__setattr__(self, "load_date", as_date(self.load_date))
        object.__setattr__(self, "since", as_timestamp(self.since) if self.since is not None else as_timestamp(self.load_date))
        if self.until is not None:
            object.__setattr__(self, "until", as_timestamp(self.until))
        object.__setattr__(self, "run_ts", as_timestamp(self.run_ts) if self.run_ts is not None else as_timestamp(self.load_date))
        object.__setattr__(self, "calendar_start", as_date(self.calendar_start))
        object.__setattr__(self, "calendar_end", as_date(self.calendar_end))
        if self.date_basis not in ("load", "service"):
            raise ValueError("date_basis must be 'load' or 'service'")

    @property
    def load_date_str(self) -> str:
        return self.load_date.isoformat()

    @property
    def effective(self) -> dt.date:
        """Date that opens and closes history versions: the day of the run clock."""
        return self.run_ts.date()

    def but(self, **changes) -> "LoadParams":
        return replace(self, **changes)


def backfill_params() -> LoadParams:
    """The standard backfill: one batch dated 2025-01-01 holding every row changed since 2019-01-01,
    facts dated by their meeting, calendar 2018-01-01..2030-01-01, clock 2025-01-01 00:00."""
    return LoadParams(load_date=dt.date(2025, 1, 1), since=dt.datetime(2019, 1, 1),
                      run_ts=dt.datetime(2025, 1, 1), calendar_start=dt.date(2018, 1, 1),
                      calendar_end=dt.date(2030, 1, 1), date_basis="service")
