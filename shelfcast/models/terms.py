"""Linear and quadratic regression terms built from a feature encoding."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import SizeLimitError
from shelfcast.functions.literals import literal_array
from shelfcast.models.encoding import STORE_COL, Encoding, store_feature_name

# Fitting solves one dense system over the shared terms. MLlib's solver has the same feature limit.
MAX_SHARED_TERMS = 4_096


class Term(NamedTuple):
    """The product of two entries of the feature vector, where entry 0 is the constant 1.

    A store-specific term is also multiplied by the store's indicator. Its full name concatenates
    ``name``, the indicator's name and ``suffix``.
    """

    left: int
    right: int
    kind: str
    name: str
    suffix: str = ""


@dataclass(frozen=True)
class Terms:
    """The terms shared by all stores (intercept first) and the store-specific (``own``) terms.

    Linear terms come first, then interactions, then squares, so a simpler model's terms are a
    prefix of a more complex model's. Indicators from the same column are mutually exclusive, so
    their interactions are omitted.
    """

    shared: list[Term]
    own: list[Term]

    @classmethod
    def of(
        cls, encoding: Encoding, degree: int = 1, interaction_only: bool = False
    ) -> "Terms":
        """Build the terms for the given degree; ``interaction_only`` omits the squared terms."""
        if degree not in (1, 2):
            raise ValueError(f"The degree must be 1 or 2, not {degree}")
        features = [
            (i, *feature) for i, feature in enumerate(encoding.shared_features, 1)
        ]
        shared = [Term(0, 0, "intercept", "intercept")]
        shared += [Term(i, 0, "single", name) for i, name, _ in features]
        own = [Term(0, 0, "single", "")]
        if degree == 2:
            for (left, left_name, left_col), (
                right,
                right_name,
                right_col,
            ) in combinations(features, 2):
                if left_col != right_col:
                    shared.append(
                        Term(left, right, "pair", f"{left_name} {right_name}")
                    )
            for i, name, column in features:
                precedes_store = encoding.position_of(column) < encoding.position_of(
                    STORE_COL
                )
                own.append(
                    Term(
                        i,
                        0,
                        "pair",
                        *((f"{name} ", "") if precedes_store else ("", f" {name}")),
                    )
                )
        if degree == 2 and not interaction_only:
            shared += [Term(i, i, "square", f"{name}^2") for i, name, _ in features]
            own.append(Term(0, 0, "square", "", "^2"))
        if len(shared) > MAX_SHARED_TERMS:
            raise SizeLimitError(
                f"{len(shared):,} shared terms exceed {MAX_SHARED_TERMS:,}"
            )
        return cls(shared, own)

    def attribute(self, field: str, data_type: str) -> Column:
        """Look up a term's field by ``term_no``. Store-specific terms follow the shared ones."""
        values = [getattr(term, field) for term in self.shared + self.own]
        return literal_array(values, data_type)[F.col("term_no")]

    def full_name(self) -> Column:
        """Return the full name of term ``term_no``. The store must be null for shared terms."""
        name, suffix = (self.attribute(field, "string") for field in ("name", "suffix"))
        return F.concat_ws("", name, store_feature_name(), suffix)


def expand_terms(train_df: DataFrame, encoding: Encoding, terms: Terms) -> DataFrame:
    """Explode each training row into one row per nonzero term, adding ``term_no`` and ``value``."""
    return _expand_vectors(
        train_df.withColumn("vector", encoding.vector()), encoding, terms
    )


def occurring_terms(train_df: DataFrame, encoding: Encoding, terms: Terms) -> DataFrame:
    """Return the name of every ``term`` that is nonzero in at least one training row.

    The result depends only on which features are zero, so rows are deduplicated to each store's
    few distinct sparsity patterns before being expanded.
    """
    nonzero_mask = F.transform(
        encoding.vector(), lambda value: (value != 0).cast("tinyint")
    )
    patterns_df = train_df.select(STORE_COL, nonzero_mask.alias("vector")).distinct()
    terms_df = (
        _expand_vectors(patterns_df, encoding, terms)
        .select("term_no", _term_store_id(terms))
        .distinct()
    )
    return terms_df.select(terms.full_name().alias("term"))


def _expand_vectors(
    vectors_df: DataFrame, encoding: Encoding, terms: Terms
) -> DataFrame:
    is_shared = F.col("term_no") < len(terms.shared)
    term_indices = literal_array(range(1, len(terms.shared) + len(terms.own)), "int")
    left, right = (
        F.col("vector")[terms.attribute(side, "int")] for side in ("left", "right")
    )
    return (
        vectors_df.withColumn("term_no", F.explode(term_indices))
        .withColumn("value", left * right)
        .filter(
            (F.col("value") != 0)
            & (is_shared | (F.col(STORE_COL) != encoding.first_store))
        )
        .drop("vector")
    )


def _term_store_id(terms: Terms) -> Column:
    """Return the store ID for term ``term_no``, or null for a shared term."""
    return F.when(F.col("term_no") >= len(terms.shared), F.col(STORE_COL)).alias(
        STORE_COL
    )


def term_support(train_df: DataFrame, encoding: Encoding, terms: Terms) -> DataFrame:
    """Compute each term's nonzero count and its mean and maximum absolute value.

    ``train_df`` must be the data that the encoding was fitted on.
    """
    aggregations = {
        "n_nonzero": F.count("*"),
        "mean_abs": F.sum(F.abs("value")) / encoding.n_rows,
        "max_abs": F.max(F.abs("value")),
    }
    kind = terms.attribute("kind", "string")
    return (
        expand_terms(train_df, encoding, terms)
        .groupBy("term_no", _term_store_id(terms))
        .agg(*[agg_expr.alias(name) for name, agg_expr in aggregations.items()])
        .select(terms.full_name().alias("term"), kind.alias("kind"), *aggregations)
    )
