"""Find bot traffic in request logs with PySpark, in tables and in streams."""

from botwatch.operators.detection import find_bots, find_bots_by_arrival
from botwatch.operators.windows import window_metrics
from botwatch.rules import ARRIVAL_TIME_RULE, EVENT_TIME_RULE, Rule, Windows

__all__ = [
    "ARRIVAL_TIME_RULE",
    "EVENT_TIME_RULE",
    "Rule",
    "Windows",
    "find_bots",
    "find_bots_by_arrival",
    "window_metrics",
]
