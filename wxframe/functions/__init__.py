"""Column-level helpers built only from Spark's own expressions."""

from wxframe.functions.scalars import (
    clip_lower,
    month_index,
    round_half_away,
    round_half_even,
    round_half_up_int,
    to_number,
)
