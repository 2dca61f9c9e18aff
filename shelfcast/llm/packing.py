"""Pack documents into training windows by minimum bin slack (Gupta and Ho, 1999).

Each document is split into full windows and a remainder. Remainders of equal length are
interchangeable, so packing is planned on their length histogram, which has fewer entries than a
window has tokens. Spark then ranks the remainders of each length and joins them to the plan.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.tokenizing import ID_TYPE, tokenize
from shelfcast.runtime.bounded import (
    broadcast_if_small,
    collect_bounded,
    create_small_dataframe,
)

RANK_GROUP_ROWS = 200_000
MIN_SALTS = 32


class PlacementRun(NamedTuple):
    """Positions for ``size`` remainders of the same length, starting at rank ``first_rank``.

    Remainders are placed in contiguous groups of ``abreast``, starting at ``position`` in the
    concatenated token stream. Each group starts ``stride`` tokens after the previous one.
    """

    remainder: int
    first_rank: int
    size: int
    abreast: int
    position: int
    stride: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 1024,
    max_slack: int | None = None,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per piece.

    ``end_id`` is appended to every document, so a null or empty text is one token. The columns
    are ``doc_id``, ``start`` and ``length`` within the document, the piece's ``ids`` as the bytes
    of little-endian unsigned 32-bit integers, ``doc_tokens``, ``sequence_id`` and ``offset``.
    Sequences are numbered from 0 and filled from offset 0, both without gaps.

    A remainder is not split if it can be packed into a window with at most ``max_slack`` unused
    tokens (default: 1% of the window). The rest are concatenated and split at window boundaries.
    """
    if window < 1:
        raise ValueError("A window holds at least one token")
    tokenized = tokenize(docs, tokenizer_path, end_id, unit=window)
    remainders = tokenized.withColumn("remainder", F.col("n_tokens") % window).filter(
        "remainder > 0"
    )
    histogram = dict(
        collect_bounded(remainders.groupBy("remainder").count(), window, "lengths")
    )
    slack = window // 100 if max_slack is None else max_slack
    runs, n_planned = plan_windows(histogram, window, slack)

    n_salts = max(
        MIN_SALTS, math.ceil(max(histogram.values(), default=0) / RANK_GROUP_ROWS)
    )
    placed = _place_remainders(_rank_remainders(remainders, n_salts), runs, window)
    return placed.unionByName(_full_window_pieces(tokenized, window, n_planned)).select(
        "doc_id",
        "start",
        "length",
        "ids",
        F.col("n_tokens").alias("doc_tokens"),
        F.expr(f"position div {window}").alias("sequence_id"),
        (F.col("position") % window).alias("offset"),
    )


def build_padded_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Assemble pieces into rows of ``sequence_id``, ``n_tokens``, ``offsets`` and padded ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    concatenated = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    ids = F.call_function(
        "rpad", concatenated, F.lit(window * ID_TYPE.itemsize), padding
    )
    offsets = F.col("parts.offset").alias("offsets")
    return grouped.select("sequence_id", "n_tokens", offsets, ids.alias("ids"))


def plan_windows(
    histogram: Mapping[int, int], window: int, max_slack: int
) -> tuple[list, int]:
    """Return the placement runs for all remainders and the number of windows they occupy.

    Each window takes the longest unplaced remainder, plus the combination that leaves the least
    slack. That pattern is repeated while the counts allow, so the work does not grow with the corpus.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    runs, unpacked, position = [], [], 0

    while remaining:
        longest = next(iter(remaining))
        pattern = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, window - longest
        )
        pattern = {longest: pattern.pop(longest, 0) + 1} | pattern
        if window - sum(length * n for length, n in pattern.items()) > max_slack:
            unpacked.append((longest, remaining.pop(longest)))
            continue
        repeats = min(remaining[length] // n for length, n in pattern.items())
        offset = 0
        for length, n in pattern.items():
            first_rank = histogram[length] - remaining[length]
            runs.append(
                PlacementRun(
                    length, first_rank, n * repeats, n, position + offset, window
                )
            )
            offset += n * length
            remaining[length] -= n * repeats
            if not remaining[length]:
                del remaining[length]
        position += repeats * window

    for length, count in unpacked:
        runs.append(
            PlacementRun(length, histogram[length] - count, count, 1, position, length)
        )
        position += count * length
    return runs, -(-position // window)


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Return how many of each length to take to maximize their sum without exceeding ``capacity``.

    Bit ``s`` of ``reachable`` is set if the lengths seen so far can sum to ``s``. Backtracking
    through its history recovers the counts, using as few of the later lengths as possible.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        usable, batch = min(count, capacity // length), 1
        if usable:
            history.append((length, reachable))
        while usable:
            batch = min(batch, usable)
            reachable |= (reachable << batch * length) & mask
            usable, batch = usable - batch, 2 * batch
        if reachable >> capacity:
            break

    total, chosen = reachable.bit_length() - 1, {}
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def _rank_remainders(remainders: DataFrame, n_salts: int) -> DataFrame:
    """Return each remainder with its token ids and its ``rank`` among those of the same length.

    The rank is the row's index within a salted group plus the sizes of the preceding groups.
    Salting avoids skew, where one task would hold all remainders of a common length.
    """
    salted = remainders.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(n_salts)))
    group_keys = ["remainder", "salt"]
    running_count = F.sum("count").over(Window.partitionBy("remainder").orderBy("salt"))
    group_sizes = salted.groupBy(group_keys).count()
    group_offsets = group_sizes.select(
        *group_keys, (running_count - F.col("count")).alias("rank")
    )
    local_rank = F.row_number().over(Window.partitionBy(group_keys).orderBy("row")) - 1
    tail_ids = _slice_ids(F.col("n_tokens") - F.col("remainder"), F.col("remainder"))
    tails = salted.select(
        *group_keys, "row", "doc_id", "n_tokens", tail_ids.alias("ids")
    )
    return tails.join(group_offsets, group_keys).withColumn(
        "rank", F.col("rank") + local_rank
    )


def _place_remainders(
    ranked: DataFrame, runs: list[PlacementRun], window: int
) -> DataFrame:
    """Assign remainders their planned positions, splitting any that cross a window boundary."""
    schema = ", ".join(f"{name} long" for name in PlacementRun._fields)
    runs_df = broadcast_if_small(
        create_small_dataframe(ranked.sparkSession, runs, schema)
    )
    placed = ranked.join(runs_df, "remainder").withColumn(
        "rank", F.expr("rank - first_rank")
    )
    position = F.expr(
        "position + rank div abreast * stride + rank % abreast * remainder"
    )
    remainder = F.col("remainder")
    head_length = F.least(remainder, window - position % window)

    def build_piece(offset: Column, length: Column) -> Column:
        return F.struct(
            (F.col("n_tokens") - remainder + offset).alias("start"),
            length.alias("length"),
            _slice_ids(offset, length).alias("ids"),
            (position + offset).alias("position"),
        )

    pieces = F.inline(
        F.array(
            build_piece(F.lit(0), head_length),
            build_piece(head_length, remainder - head_length),
        )
    )
    in_run = placed.filter("0 <= rank and rank < size")
    return in_run.select("doc_id", "n_tokens", pieces).filter("length > 0")


def _full_window_pieces(
    tokenized: DataFrame, window: int, first_sequence: int
) -> DataFrame:
    """Return the pieces that fill an entire window, numbered without a shuffle."""
    starts = F.sequence(
        F.lit(0).cast("long"), F.col("n_tokens") - window, F.lit(window)
    )
    pieces = tokenized.filter(F.col("n_tokens") >= window).withColumn(
        "start", F.explode(starts)
    )
    return pieces.select(
        "doc_id",
        "n_tokens",
        "start",
        F.lit(window).cast("long").alias("length"),
        _slice_ids(F.col("start"), F.lit(window)).alias("ids"),
        ((first_sequence + F.col("before")) * window + F.col("start")).alias(
            "position"
        ),
    )


def _slice_ids(start: Column, length: Column) -> Column:
    first_byte = start * ID_TYPE.itemsize + 1
    n_bytes = length * ID_TYPE.itemsize
    return F.col("ids").substr(first_byte.cast("int"), n_bytes.cast("int"))
