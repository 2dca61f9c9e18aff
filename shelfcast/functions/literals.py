"""Helpers for building expressions over hundreds of columns or literals."""

import json
from collections.abc import Iterable, Mapping
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(column_name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column_name.replace("`", "``") + "`"


def sql_array(expressions: Iterable[str], element_type: str) -> Column:
    """Build an array from SQL expressions in one parse call instead of column by column."""
    return F.expr(f"array({', '.join(expressions)})").cast(f"array<{element_type}>")


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def literal_lookup(
    mapping: Mapping[int, object], key: Column, value_type: str
) -> Column:
    """Look up an integer key in a small constant mapping, returning null if it is missing.

    Spark scans map literals linearly, and a broadcast join has to wait for a separate job. This
    uses a perfect hash instead: the key indexes an array modulo a size that has no collisions.
    """
    size = next(
        n
        for n in count(len(mapping) + 1)
        if len({k % n for k in mapping}) == len(mapping)
    )
    slot_keys = list(map({k % size: k for k in mapping}.get, range(size)))
    slot = F.pmod(key, F.lit(size))
    slot_values = literal_array(map(mapping.get, slot_keys), value_type)
    return F.when(literal_array(slot_keys, "bigint")[slot] == key, slot_values[slot])
