"""Channel priorities, and sets of channels encoded as bitmasks.

A bitmask is a fixed-width value, so ``bit_or`` collects a group's channels inside a code-generated
hash aggregate and masks from different micro-batches can be merged later.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktide.functions.labels import lookup
from stocktide.policy import UNKNOWN_CHANNEL_PRIORITY, Policy


def channel_priority(policy: Policy) -> Column:
    """Return the priority of the row's channel."""
    return lookup("channel", policy.channel_priority, UNKNOWN_CHANNEL_PRIORITY)


def channel_mask(policy: Policy, condition: Column | None = None) -> Column:
    """Aggregate a group's channels into a bitmask, optionally filtering rows by ``condition``."""
    bit = lookup("channel", _get_channel_bits(policy), 0).cast("long")
    return F.bit_or(bit if condition is None else F.when(condition, bit).otherwise(0))


def mask_to_channel_names(mask: Column, policy: Policy) -> Column:
    """Decode a bitmask to comma-separated channel names in priority order; '' for an empty mask."""
    names = (
        F.when(mask.bitwiseAND(bit) != 0, name)
        for name, bit in _get_channel_bits(policy).items()
    )
    return F.concat_ws(",", *names)


def _get_channel_bits(policy: Policy) -> dict[str, int]:
    return {name: 1 << position for position, name in enumerate(policy.channels)}
