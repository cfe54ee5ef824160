"""Run parameters: clocks, thresholds and sync limits.

Every value that changes a result is an explicit field, so a run can be
replayed exactly by passing the same settings. Clock fields left as ``None``
resolve to the wall clock (UTC) when a job starts.
"""

from __future__ import annotations

import dataclasses
import datetime as dt


@dataclasses.dataclass(frozen=True)
class AlertThresholds:
    """Alert cut-offs. Comparisons are strict (value > threshold)."""

    yard_time_minutes: float = 75.0
    load_variance_percent: float = 5.0
    late_delivery_minutes: float = 30.0
    ar_overdue_amount: float = 10000.0


@dataclasses.dataclass(frozen=True)
class RunSettings:
    """Parameters of one warehouse run."""

    # Folder that keeps tables, checkpoints and logs from run to run; None for a new folder each time.
    warehouse: str | None = None
    # Sync: windows run up to sync_end; landed rows are stamped with pulled_at.
    sync_end: dt.datetime | None = None
    pulled_at: dt.datetime | None = None
    sync_start: dt.datetime | None = None
    entities: tuple[str, ...] | None = None
    window_days: int = 1
    max_pages: int = 2000
    # Models.
    as_of_date: dt.date | None = None
    late_sla_minutes: int = 90
    high_variance_pct: float = 5.0
    # Alerts and reports.
    thresholds: AlertThresholds = AlertThresholds()
    triggered_at: dt.datetime | None = None
    report_clock: dt.datetime | None = None
    # Tenant zone for local service dates.
    tenant_zone: str = "America/Chicago"

    def __post_init__(self) -> None:
        if self.window_days < 1:
            raise ValueError("window_days must be at least 1")

    @staticmethod
    def _now() -> dt.datetime:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def resolved_sync_end(self) -> dt.datetime:
        return self.sync_end or self._now()

    def resolved_pulled_at(self) -> dt.datetime:
        return self.pulled_at or self._now()

    def resolved_as_of_date(self) -> dt.date:
        return self.as_of_date or self._now().date()

    def resolved_triggered_at(self) -> dt.datetime:
        return self.triggered_at or self._now()

    def resolved_report_clock(self) -> dt.datetime:
        return self.report_clock or self.triggered_at or self._now()

    def replace(self, **changes) -> "RunSettings":
        return dataclasses.replace(self, **changes)
