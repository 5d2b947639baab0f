"""Column expressions shared by the operators and analyses."""
from tidepool.functions.time import (
    ceil_to,
    epoch_day,
    floor_to,
    millis_ts,
    seconds_ts,
)

__all__ = [
    "ceil_to",
    "epoch_day",
    "floor_to",
    "millis_ts",
    "seconds_ts",
]
