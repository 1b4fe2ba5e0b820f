"""Column builders shared by batch and streaming operators."""

from cartlytics.functions.columns import (
    base10_long, day_key, epoch_to_timestamp, fits_int, hour_key, is_type,
    join_in_order, order_key, utc_text,
)
