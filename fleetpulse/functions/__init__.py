"""Column-level helpers shared by the operators.  All are built-in Spark expressions."""

from fleetpulse.functions.names import fold_name, machine_of
from fleetpulse.functions.timecodes import (
    boundary_diff,
    hhmmss_seconds,
    packed_datetime,
    round_to_minute,
    seconds_between,
    ts_lit,
)
from fleetpulse.functions.like import anchored, like_match, like_regex, like_rule, like_text, matches, matching_rules
from fleetpulse.functions.units import to_megabytes

__all__ = [
    "fold_name",
    "machine_of",
    "boundary_diff",
    "round_to_minute",
    "hhmmss_seconds",
    "packed_datetime",
    "seconds_between",
    "ts_lit",
    "like_match",
    "like_regex",
    "like_rule",
    "like_text",
    "matches",
    "matching_rules",
    "anchored",
    "to_megabytes",
]
