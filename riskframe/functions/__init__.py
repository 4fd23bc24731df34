"""Column-level helpers: unit conversions, dates, hashing and size-checked broadcasts."""

from riskframe.functions.columns import (
    cents_to_dollars,
    hash_bucket,
    minor_units_to_usd,
    month_start,
    normalise_uuid,
    is_uuid,
)
from riskframe.functions.sizing import broadcast_if_small, row_count_at_most
