"""Constants for table values, and the business rules passed to jobs as a single policy object."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Event types.
SALE = "SALE"
RESTOCK = "RESTOCK"

# Event resolution statuses.
PENDING = "PENDING"
ACCEPTED = "ACCEPTED"
REJECTED = "REJECTED_NO_STOCK"

# Labels for a window with a rejected sale: several channels competed, or one exceeded the stock.
STOCK_COLLISION = "STOCK_COLLISION"
OVERSELL_ATTEMPT = "OVERSELL_ATTEMPT"

# Alert levels, most urgent first.
OUT_OF_STOCK = "OUT_OF_STOCK"
CRITICAL = "CRITICAL"
WARNING = "WARNING"
OK = "OK"
ALERT_LEVELS = (OUT_OF_STOCK, CRITICAL, WARNING, OK)

# Channel ranks (the lowest is served first) and the fallback rank for unknown channels.
CHANNEL_PRIORITY = {"POS": 1, "APP": 2, "WEB": 3}
UNKNOWN_CHANNEL_PRIORITY = 99

# Channel sets are stored as a bitmask in a 64-bit integer.
MAX_CHANNELS = 63


@dataclass(frozen=True)
class Policy:
    """Business rules for allocating stock between channels and raising stock alerts.

    Attributes:
        channel_priority: the valid channels and their ranks; the lowest rank is served first.
        window_seconds: length of the windows within which rank takes precedence over event time.
        velocity_hours: trailing period over which the sales rate is measured.
        critical_hours: hours of stock cover at or below which the alert level is CRITICAL.
        warning_hours: hours of stock cover at or below which the alert level is WARNING.
        utc_offset_hours: the retail chain's UTC offset, which defines day and week boundaries.
    """

    channel_priority: Mapping[str, int] = field(default_factory=CHANNEL_PRIORITY.copy)
    window_seconds: int = 10
    velocity_hours: int = 24
    critical_hours: int = 24
    warning_hours: int = 72
    utc_offset_hours: int = -6

    def __post_init__(self) -> None:
        if not 0 < len(self.channel_priority) <= MAX_CHANNELS:
            raise ValueError(f"a policy needs between 1 and {MAX_CHANNELS} channels")
        if self.window_seconds <= 0 or self.velocity_hours <= 0:
            raise ValueError("window_seconds and velocity_hours must be positive")
        if not 0 <= self.critical_hours <= self.warning_hours:
            raise ValueError("critical_hours must lie between 0 and warning_hours")

    @property
    def channels(self) -> list[str]:
        """The valid channels, in priority order."""
        return sorted(
            self.channel_priority, key=lambda name: (self.channel_priority[name], name)
        )


DEFAULT_POLICY = Policy()
