"""Column expressions shared by the operators."""

from cartsight.functions.numeric import round_half_even, nan_to_null
from cartsight.functions.random import hash_uniform
from cartsight.functions.temporal import (
    parse_event_time,
    parse_shop_time,
    event_time_accepted,
)

__all__ = [
    "event_time_accepted",
    "hash_uniform",
    "nan_to_null",
    "parse_event_time",
    "parse_shop_time",
    "round_half_even",
]
