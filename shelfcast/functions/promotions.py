"""Column expressions for price validation, discount depth and promotion classification."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# A discount deeper than this fraction of the regular price is a promotion.
PROMO_THRESHOLD = 0.05

# Promotion intensity bucket boundaries, as the share of items on promotion in a department-week.
# The resulting buckets are "0 (no promo)", "0–1%", "1–3%", "3–5%" and "5%+".
BUCKET_EDGES = (0.01, 0.03, 0.05)


def is_valid_price(price: Column) -> Column:
    """Check whether a price is finite and positive. Return null for a null price."""
    return (price > 0) & (price < math.inf)


def discount_depth(regular_price: Column, sell_price: Column) -> Column:
    """Return the discount as a fraction of the regular price, floored at 0.

    The result is null if either price is null. It is rounded to nine decimal places so that a
    discount of exactly 5% equals 0.05 despite floating-point error.
    """
    depth = F.round((regular_price - sell_price) / regular_price, 9)
    return F.when(sell_price >= regular_price, 0.0).otherwise(depth)


def promotion_flag(depth: Column, threshold: float = PROMO_THRESHOLD) -> Column:
    """Return 1 if the discount depth is strictly greater than the threshold, else 0."""
    return F.when(depth > threshold, 1).otherwise(0)


def promo_bucket(
    share: Column, edges: Sequence[float] = BUCKET_EDGES
) -> dict[str, Column]:
    """Return a promotion share's bucket label and sort order. Edges fall in the upper bucket."""
    bounds = [f"{100 * edge:g}" for edge in (0, *edges)]
    labels = [
        "0 (no promo)",
        *(f"{lo}–{hi}%" for lo, hi in pairwise(bounds)),
        f"{bounds[-1]}%+",
    ]
    edge_checks = [share > 0, *(share >= edge for edge in edges)]
    bucket_order = sum((check.cast("int") for check in edge_checks), F.lit(1))
    return {
        "promo_bucket": F.get(F.lit(labels), bucket_order - 1),
        "bucket_order": bucket_order,
    }
