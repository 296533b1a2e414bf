"""Bot detection rules, each defined by a sliding window and three thresholds."""

from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default timings of the streaming jobs, in seconds.
TRIGGER_SECONDS = 60
FLAG_TTL_SECONDS = 90
WATERMARK_SECONDS = 300

# Clock skew tolerance: how far a request's event time may be ahead of its arrival time.
TOLERANCE_SECONDS = 300


@dataclass(frozen=True)
class Windows:
    """Half-open windows of `length` seconds that start at every epoch multiple of `slide`."""

    length: int = 120
    slide: int = 60

    def __post_init__(self) -> None:
        if not 1 <= self.slide <= self.length:
            raise ValueError(f"slide must be from 1 to the window length, got {self}")

    @property
    def pane(self) -> int:
        """Length in seconds of the largest tumbling pane that aligns with every window."""
        return gcd(self.length, self.slide)


@dataclass(frozen=True)
class Rule:
    """A client is suspect in a window where it exceeds all three thresholds.

    A window with clicks but no views has an infinite ratio and always triggers the ratio signal.
    A window with neither has a NaN ratio, which triggers the signal only if `nan_passes` is set.

    The methods read the columns produced by `botwatch.operators.windows.aggregate_metrics`;
    `prefix` selects one of its subsets. A threshold may be a column, allowing it to vary by row.
    """

    count_over: int | Column = 59
    categories_over: int | Column = 15
    ratio_over: float | Column = 2.5
    nan_passes: bool = True
    windows: Windows = Windows()

    def rate_sign(self, prefix: str = "") -> Column:
        """Check whether the request count exceeds its threshold."""
        return F.col(f"{prefix}cnt") > self.count_over

    def spread_sign(self, prefix: str = "") -> Column:
        """Check whether the distinct category count exceeds its threshold."""
        return F.col(f"{prefix}uniq_cnt") > self.categories_over

    def ratio_sign(self, prefix: str = "") -> Column:
        """Check whether the click-to-view ratio exceeds its threshold."""
        clicks = F.col(f"{prefix}clicks")
        views = F.col(f"{prefix}views")
        no_views_signal = F.lit(True) if self.nan_passes else clicks > 0
        return F.when(views > 0, clicks / views > self.ratio_over).otherwise(
            no_views_signal
        )

    def lasting_signs(self, prefix: str = "") -> Column:
        """Check both monotonic signals; unlike the ratio, more requests cannot clear them."""
        return self.rate_sign(prefix) & self.spread_sign(prefix)

    def matches(self, prefix: str = "") -> Column:
        """Check whether all three signals are triggered."""
        return self.lasting_signs(prefix) & self.ratio_sign(prefix)


# Default rules for event-time and arrival-time windows.
EVENT_TIME_RULE = Rule()
ARRIVAL_TIME_RULE = Rule(count_over=58, nan_passes=False)
