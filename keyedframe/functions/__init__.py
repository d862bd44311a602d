"""Column functions: partition tokens, slices, shards and UTC time helpers."""

from keyedframe.functions.timecols import (
    floor_to_seconds,
    instant,
    instant_micros,
    micros,
    utc_day,
)
from keyedframe.functions.tokens import (
    TOKEN_SPACE,
    in_slice,
    partition_token,
    shard_of,
    slice_bounds,
    token_slice,
)

__all__ = [
    "TOKEN_SPACE",
    "floor_to_seconds",
    "in_slice",
    "instant",
    "instant_micros",
    "micros",
    "partition_token",
    "shard_of",
    "slice_bounds",
    "token_slice",
    "utc_day",
]
