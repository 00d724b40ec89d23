"""Column expressions shared by the operators."""

from catalens.functions.columns import (
    category_leaf_id,
    category_leaf_name,
    is_ranked,
    listed_date,
    rank_band,
)
