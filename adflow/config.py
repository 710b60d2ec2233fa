"""Policy settings shared by the auction, state and streaming operators."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Timing and tie-break settings.

    window_ms: tumbling window of the impression counts.
    watermark_delay_ms, allowed_lateness_ms: an event is dropped once the highest event time
        seen before it reaches its window end plus both delays.
    counter_ttl_ms: a frequency counter expires this long after its last write; every write
        restarts the expiry.
    history_ms: a win-history write removes the user's entries this much older than it.
    visibility_lag_ms: a window's counts become visible to auctions this long after its end.
    history_mode: 'last_write' (history is trimmed relative to the user's latest win) or
        'sliding' (relative to the request time).
    seed: seeds the hash that breaks ties among equal top bids.
    """

    window_ms: int = 10_000
    watermark_delay_ms: int = 2_000
    allowed_lateness_ms: int = 2_000
    counter_ttl_ms: int = 86_400_000
    history_ms: int = 3_600_000
    visibility_lag_ms: int = 2_000
    history_mode: str = "last_write"
    seed: int = 42

    @property
    def drop_after_ms(self) -> int:
        """Distance past a window's end at which later events are dropped."""
        return self.watermark_delay_ms + self.allowed_lateness_ms


DEFAULT_POLICY = Policy()

# Outcome symbols of the auction-result event, in the order the event schema declares them.
OUTCOMES = ["FILLED", "NO_FILL_BLOCKING", "NO_FILL_FREQ_COMPSEP", "NO_FILL_FLOOR", "NO_FILL_OTHER"]

# Names of the three filter stages that follow size matching, then the selection stage.
STAGE_NAMES = ["blocking", "freq+compsep", "floor", "selection"]

# No-bid reason codes: no creative of the slot size, then empty after blocking, after
# frequency and separation, after the floor.
NBR_NO_MATCH = 200
NBR_AFTER_STAGE = [201, 202, 203]
NBR_OTHER = 0

# Largest inventory (number of creatives) that is broadcast to every task.
MAX_BROADCAST_OFFERS = 2_000_000
# Largest number of rows of a small lookup table (advertisers, campaigns, arrival buckets)
# that is broadcast.
MAX_BROADCAST_ROWS = 5_000_000
