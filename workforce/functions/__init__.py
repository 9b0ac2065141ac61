"""Column expressions: label cleaning, exact decimals, tenure bands and risk rules."""

from workforce.functions.labels import (
    blank_to_null,
    clean_flag,
    cleaned_label,
    flag_group,
    is_flag_no,
    is_flag_yes,
    trim_spaces,
)
from workforce.functions.numbers import (
    decimal_mean,
    exact_quotient,
    int_text_fits,
    parse_int_text,
    rate_pct,
    text_fits,
)
from workforce.functions.rules import (
    ACTION_RULES,
    SEGMENT_RULES,
    RiskRule,
    action_risk_score,
    risk_bucket,
    risk_score,
    segment_risk_score,
    tenure_band,
)

__all__ = [
    "ACTION_RULES",
    "SEGMENT_RULES",
    "RiskRule",
    "action_risk_score",
    "blank_to_null",
    "clean_flag",
    "cleaned_label",
    "decimal_mean",
    "exact_quotient",
    "flag_group",
    "int_text_fits",
    "is_flag_no",
    "is_flag_yes",
    "parse_int_text",
    "rate_pct",
    "risk_bucket",
    "risk_score",
    "segment_risk_score",
    "tenure_band",
    "text_fits",
    "trim_spaces",
]
