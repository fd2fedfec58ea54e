"""Column expressions shared by operators and plans."""

from review_analytics.functions.columns import (
    as_set,
    is_blank,
    is_single_json_object,
    month_of,
    fold_city,
)

__all__ = ["as_set", "is_blank", "is_single_json_object", "month_of", "fold_city"]
