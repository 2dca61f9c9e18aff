"""Near-duplicate detection with an exact, size-aware Jaccard similarity join on word shingles.

With shingles sorted by ascending frequency, two similar sets share ``c`` shingles within short
prefixes. Following Deng, Tao and Li (2018), small sets are matched by enumerating the ``c``-subsets
of their prefixes. Large sets would have too many subsets, so they probe the posting lists of their
shingles and count the matches. The size boundary is chosen to minimize the total cost.

Near-duplicate clusters are never expanded into all pairs. Each set is first compared with one
center set per posting list, and the join then looks only for edges between the resulting components.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, map_to_components
from shelfcast.llm.frames import filter_by_row_keys, row_key, materialize, summary
from shelfcast.llm.shingle_sets import build_shingle_sets, text_digest
from shelfcast.runtime.bounded import collect_bounded

# An index entry is shuffled about four times, whereas scanning one in a posting list is one step.
ENTRY_COST = 4

_SIZE_CLASSES_PER_DOUBLING = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when their sets of ``width``-word shingles reach a Jaccard ``threshold``.

    ``subset_size`` and ``boundary`` affect only performance. Sets of up to ``boundary`` shingles
    are treated as small; by default the boundary is chosen by a cost model.
    """

    width: int = 5
    threshold: float = 0.8
    subset_size: int = 2
    boundary: int | None = None

    def __post_init__(self):
        if self.width < 1 or self.subset_size < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "Width and subset size are at least 1, and the threshold is in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that all comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def overlap(self) -> int:
        """The subset size, capped at the minimum overlap of any two distinct matching sets."""
        min_overlap = (
            math.ceil(self.ratio / (1 - self.ratio)) if self.ratio < 1 else math.inf
        )
        return min(self.subset_size, min_overlap)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles`` and ``component_id``.

    Text is split on ASCII whitespace with A-Z lowercased, and a text with too few words forms a
    single shingle. Shingles are compared by 64-bit hash. The component id is the smallest id in
    the connected component, or null if all ids are null. A text that is null or has no words never
    matches. Rows that share an id are treated as separate documents.
    """
    members = _assign_components(docs, similarity).withColumn(
        "doc_id", F.col("row.doc_id")
    )
    min_ids = summary(members, ["component"], F.min("doc_id").alias("first"))
    component_id = F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("doc_id"))
    return members.join(min_ids, "component").select(
        "doc_id", F.col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each component, with all its columns.

    Documents without words are all kept, but exact duplicate rows are kept only once.
    """
    members = _assign_components(docs, similarity)
    first_row = F.min(F.struct(F.col("row.doc_id").isNull(), "row"))["row"].alias("row")
    empty_doc_key = F.when(F.col("size") == 0, F.col("row")).alias("alone")
    return filter_by_row_keys(
        docs, members.groupBy("component", empty_doc_key).agg(first_row)
    )


def find_similar_texts(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and the mapping from documents to texts.

    Each pair appears once, as ``text_a``, ``text_b`` and ``jaccard``. The mapping has ``doc_id``
    and ``text_id``. Prefer :func:`find_near_duplicates` when only the clusters are needed, as it
    avoids enumerating the pairs within them.
    """
    doc_keys, sets = _build_rows_and_sets(docs, similarity)
    matchable = sets.filter(F.size("shared") > 0)
    pairs = _candidate_pairs(_build_prefixes(matchable, similarity), similarity)
    edges = _links(pairs, matchable, similarity).selectExpr(
        "a as text_a", "b as text_b", "jaccard"
    )
    return edges, doc_keys.join(sets, "digest").selectExpr(
        "row.doc_id", "node as text_id"
    )


def choose_size_boundary(sets: DataFrame, similarity: SimilarityConfig) -> int:
    """Return the set size up to which subset enumeration is cheaper than scanning posting lists.

    Both costs are totaled over all sets. A scan costs one step per posting list block (see
    :func:`_probe_posting_lists`), and enumeration can save the steps for other components' blocks.
    """
    # Number of prefix subsets that end at a given position.
    n_subsets = math.prod(
        ((F.col("position") - i) / (i + 1) for i in range(similarity.overlap - 1)),
        start=F.lit(1.0),
    )
    counts = [F.count("*").alias("n"), F.sum(n_subsets).alias("n_subsets")]
    entries = _entries(sets, similarity, 1).groupBy("signature", "component", "size")
    blocks = entries.agg(*counts, F.max(F.col("listed").cast("int")).alias("listed"))
    n_own_blocks = F.sum("listed").over(Window.partitionBy("signature", "component"))
    block_counts = summary(blocks, ["signature"], F.sum("listed").alias("all"))
    saving = F.col("n") * (F.col("all") - F.col("own")) - ENTRY_COST * F.expr(
        "n_subsets - n"
    )
    size_class = F.ceil(_SIZE_CLASSES_PER_DOUBLING * F.log2("size"))
    scans = blocks.withColumn("own", n_own_blocks).join(block_counts, "signature")
    by_class = scans.groupBy(size_class).agg(F.sum(saving))
    savings = sorted(
        collect_bounded(by_class, 64 * _SIZE_CLASSES_PER_DOUBLING, "size classes")
    )
    sizes = [int(2 ** (index / _SIZE_CLASSES_PER_DOUBLING)) for index, _ in savings]
    cumulative_savings = accumulate(saved for _, saved in savings)
    return max([(0.0, 0), *zip(cumulative_savings, sizes, strict=True)])[1]


def _build_rows_and_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``row`` key and ``digest``, and each text's set as its own component."""
    keys = [row_key().alias("row"), text_digest().alias("digest")]
    doc_keys = materialize(
        docs.select(*keys, F.octet_length("text").alias("n_bytes")), "documents"
    )
    n_bytes = doc_keys.agg(F.sum("n_bytes")).first()[0] or 0
    sets = materialize(
        build_shingle_sets(docs, n_bytes, similarity.width, similarity.ratio), "sets"
    )
    return doc_keys, sets.withColumn("component", F.col("node"))


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's ``row`` key, shingle set ``size`` and ``component``."""
    doc_keys, sets = _build_rows_and_sets(docs, similarity)
    matchable = sets.filter(F.size("shared") > 0)

    center_pairs = _central_pairs(
        _entries(_build_prefixes(matchable, similarity), similarity, 1)
    )
    first_pass = connected_components(_links(center_pairs, matchable, similarity))
    prefixes = materialize(
        map_to_components(
            _build_prefixes(matchable, similarity), first_pass, "component"
        ),
        "prefixes",
    )
    edges = _links(_candidate_pairs(prefixes, similarity), matchable, similarity)
    second_pass = connected_components(
        edges.selectExpr("a_component as a", "b_component as b")
    )

    texts = sets.select("digest", "size", "component")
    texts = map_to_components(
        map_to_components(texts, first_pass, "component"), second_pass, "component"
    )
    return materialize(
        doc_keys.join(texts, "digest").select("row", "size", "component"), "members"
    )


def _build_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build each set's prefix, which holds the first ``overlap`` shingles shared with any match."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    required_overlap = F.expr(
        f"(size * {numerator} + {denominator - 1}) div {denominator}"
    )
    length = (F.size("shared") - required_overlap + similarity.overlap).cast("int")
    # Pad a set smaller than a subset by repeating its shingles. It can only match an identical set.
    repeats = F.ceil(length / F.size("shared")).cast("int")
    prefix = F.slice(F.flatten(F.array_repeat("shared", repeats)), 1, length)
    return sets.select(
        "node",
        "component",
        "size",
        F.size("shared").alias("n_shared"),
        prefix.alias("prefix"),
    )


def _entries(
    prefixes: DataFrame, similarity: SimilarityConfig, subset_size: int
) -> DataFrame:
    """Return one index entry per prefix subset, with its ``signature`` and last ``position``.

    If the subset holds the first shingles shared with a match, all others come after that position,
    which bounds the match's size by ``max_partner``. An entry is indexed (``listed``) only if it can
    match a set of its own size or larger, because the larger set of a pair is the probe side.
    """
    entries = prefixes.withColumns(
        {"signature": F.lit(subset_size), "position": F.lit(-1)}
    )
    for remaining in range(subset_size, 0, -1):
        next_positions = F.sequence(F.col("position") + 1, F.size("prefix") - remaining)
        entries = entries.withColumn("position", F.explode(next_positions))
        entries = entries.withColumn(
            "signature", F.expr("xxhash64(signature, prefix[position])")
        )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    max_overlap = f"least(n_shared, n_shared - position - 1 + {similarity.overlap})"
    max_partner = F.expr(
        f"{max_overlap} * {numerator + denominator}L div {numerator} - size"
    )
    bounded = entries.withColumns(
        {"max_partner": max_partner, "listed": max_partner >= F.col("size")}
    )
    return bounded.drop("prefix", "n_shared")


def _central_pairs(entries: DataFrame) -> DataFrame:
    """Pair each entry's set with its posting list's center: the set with the most size slack."""
    slack = (F.col("max_partner") - F.col("size")).alias("spare")
    center = F.max(F.struct(slack, "node", "size", "max_partner")).alias("centre")
    centers = summary(entries.filter("listed"), ["signature"], center)
    pairs = entries.join(centers, "signature").filter(
        "node != centre.node and size <= centre.max_partner and centre.size <= max_partner"
    )
    endpoints = ["least(node, centre.node) as a", "greatest(node, centre.node) as b"]
    return pairs.selectExpr(*endpoints).distinct()


def _candidate_pairs(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return all cross-component pairs that share a subset or enough indexed shingles."""
    boundary = similarity.boundary
    if boundary is None:
        boundary = choose_size_boundary(prefixes, similarity)
    is_large = F.col("size") > boundary
    subsets = _entries(
        prefixes.filter(~is_large), similarity, similarity.overlap
    ).withColumns({"searches": F.lit(True), "weight": F.lit(similarity.overlap)})
    can_match_large = F.col("listed") & (F.col("max_partner") > boundary)
    shingles = _entries(prefixes, similarity, 1).withColumns(
        {"searches": is_large, "weight": F.lit(1), "listed": can_match_large}
    )
    pairs = _probe_posting_lists(subsets.unionByName(shingles)).groupBy(
        "a", "b", "a_component", "b_component"
    )
    return pairs.agg(F.sum("weight").alias("common")).filter(
        F.col("common") >= similarity.overlap
    )


def _probe_posting_lists(entries: DataFrame) -> DataFrame:
    """Join each probe entry to the indexed entries that it could match.

    Posting lists are split into blocks by component and size, so a probe skips a whole block in
    one step if the block belongs to the same component or fails the size bounds.
    """
    columns = ["component", "size", "max_partner"]

    def select_side(df: DataFrame, side: str, *extra_columns: str) -> DataFrame:
        renamed = [F.col(name).alias(f"{side}_{name}") for name in columns]
        return df.select(
            "signature", F.col("node").alias(side), *renamed, *extra_columns
        )

    probes = select_side(entries.filter("searches"), "a", "weight")
    postings = select_side(entries.filter("listed"), "b")
    block_keys = ["signature", "b_component", "b_size"]
    blocks = postings.groupBy(block_keys).agg(F.max("b_max_partner").alias("widest"))
    matched_blocks = probes.join(blocks, "signature").filter(
        "a_component != b_component and b_size <= a_max_partner and a_size <= widest"
        " and (b_size < a_size or b_size = a_size and b_component < a_component)"
    )
    return matched_blocks.join(postings, block_keys).filter("a_size <= b_max_partner")


def _links(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the candidate pairs whose full sets reach the threshold, and add their ``jaccard``."""
    for side in ("a", "b"):
        full_set = F.struct("size", "shared").alias(f"{side}_set")
        pairs = pairs.join(sets.select(F.col("node").alias(side), full_set), side)
    n_common = F.size(F.array_intersect("a_set.shared", "b_set.shared")).cast("long")
    total_size, (numerator, denominator) = (
        F.expr("a_set.size + b_set.size"),
        similarity.ratio.as_integer_ratio(),
    )
    matches = pairs.filter(
        n_common * (numerator + denominator) >= total_size * numerator
    )
    return matches.withColumn("jaccard", n_common / (total_size - n_common))
