"""``Column`` builders: parsing, cleaning, rounding and business rules."""

from millrace.functions.numeric import (
    is_decimal_text,
    is_integer_text,
    percent,
    ratio,
    round_half_up,
    round_ratio,
    round_to_step,
)
from millrace.functions.rules import (
    bucketize,
    case_map,
    flag,
    game_key,
    alias_key,
    game_winner,
    tiered_fee,
    total_outcome,
    week_code,
)
from millrace.functions.text import (
    bool_text,
    canonicalize_surface,
    parse_grouped_int,
    split_name,
    strip_outer,
    to_whole_int,
)

__all__ = [
    "alias_key",
    "bool_text",
    "bucketize",
    "canonicalize_surface",
    "case_map",
    "flag",
    "game_key",
    "game_winner",
    "is_decimal_text",
    "is_integer_text",
    "parse_grouped_int",
    "percent",
    "ratio",
    "round_half_up",
    "round_ratio",
    "round_to_step",
    "split_name",
    "strip_outer",
    "tiered_fee",
    "to_whole_int",
    "total_outcome",
    "week_code",
]
