"""Tables maintained incrementally from a stream, with corrections for arbitrarily late trades.

A watermark would drop late trades, and without one Spark's state store grows indefinitely. Unbounded state
is therefore stored in keyed tables, and each batch reads only the time ranges it affects.
"""

from tapeworks.streaming.live.alerts import PriceJumpAlerts
from tapeworks.streaming.live.base import LiveTable
from tapeworks.streaming.live.boards import HotSymbols, LatestPrices
from tapeworks.streaming.live.bursts import ActivityBursts
from tapeworks.streaming.live.candles import MinuteCandles
from tapeworks.streaming.live.delivery import DeliveryCheck
from tapeworks.streaming.live.resent import DistinctFrames
from tapeworks.streaming.live.volume import SlidingVolume

__all__ = [
    "ActivityBursts",
    "DeliveryCheck",
    "DistinctFrames",
    "HotSymbols",
    "LatestPrices",
    "LiveTable",
    "MinuteCandles",
    "PriceJumpAlerts",
    "SlidingVolume",
]
