"""Column builders: every function returns a native Spark ``Column``.

Nothing here evaluates Python per row; the expressions compile into
whole-stage code generation alongside the rest of a plan.
"""

from lessonlens.functions.keys import decimal_key, holdout_bucket, holdout_split, utf8_text
from lessonlens.functions.scoring import (
    binary_label,
    cast_to,
    country_group,
    ratio,
    round_half_up,
    square_root,
    tier_points,
)
from lessonlens.functions.text import (
    count_message,
    field_at,
    is_cue_line,
    is_timing_line,
    letters_lower,
    line_kind,
    log_date_text,
    log_level,
    non_blank,
    pieces,
    strip_control,
    word_chars_lower,
)

__all__ = [
    "binary_label",
    "cast_to",
    "count_message",
    "country_group",
    "decimal_key",
    "field_at",
    "holdout_bucket",
    "holdout_split",
    "is_cue_line",
    "is_timing_line",
    "letters_lower",
    "line_kind",
    "log_date_text",
    "log_level",
    "non_blank",
    "pieces",
    "ratio",
    "round_half_up",
    "square_root",
    "strip_control",
    "tier_points",
    "utf8_text",
    "word_chars_lower",
]
