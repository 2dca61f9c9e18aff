"""Allow or block URLs by the longest matching rule, using a broadcast trie.

The trie is keyed by host labels from right to left, then by path segments under each host, so
lookup time depends on the length of the URL rather than the number of rules.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import SizeLimitError
from shelfcast.llm.frames import with_struct_fields

ALLOW, BLOCK = "allow", "block"
MAX_RULE_CHARACTERS = 16 * 2**20

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Sentinel trie keys that cannot collide with a host label or path segment.
_PATHS, _ENDS = 0, 1


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, with ``path`` as a path prefix."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for every ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and
    the path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    The rule with the longest combined host and path takes precedence; ties go to block rules, then
    to the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.
    """
    _validate_verdict(default)
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def match_rules_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        matches = [longest_match(trie.value, host, path) for host, path in urls]
        return pa.array([match or (None, default) for match in matches], result_type)

    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = pages.withColumns({"host": host, "path": path})
    return with_struct_fields(
        parsed_df, match_rules_udf("host", "path"), "rule", "verdict"
    )


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Build a trie of nested dicts. A rule's last path segment is matched as a prefix."""
    root, total_chars = {}, 0
    for verdict, host, path in rules:
        _validate_verdict(verdict)
        if not host or path[:1] not in ("", "/"):
            raise ValueError(
                f"A rule needs a host, and a path that starts with '/': {host}{path}"
            )
        host, total_chars = host.translate(_LOWER_CASE), total_chars + len(host) + len(
            path
        )
        if total_chars > MAX_RULE_CHARACTERS:
            raise SizeLimitError(
                f"Expected at most {MAX_RULE_CHARACTERS:,} characters of rules"
            )
        *segments, last_segment = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        entry = (len(host + path), verdict == BLOCK, len(host), host + path, verdict)
        node[last_segment] = max(entry, node.get(last_segment, entry))
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the best matching rule and its verdict, or None if no rule matches."""
    best_match = max(_iter_matching_rules(trie, host, path.split("/")), default=None)
    return best_match and best_match[-2:]


def _iter_matching_rules(
    host_node: dict, host: str, segments: list[str]
) -> Iterator[tuple]:
    for label in reversed(host.split(".")):
        host_node = host_node.get(label)
        if host_node is None:
            return
        path_node = host_node.get(_PATHS)
        for segment in segments:
            if path_node is None:
                break
            for prefix_length, entries in path_node.get(_ENDS, {}).items():
                if segment[:prefix_length] in entries:
                    yield entries[segment[:prefix_length]]
            path_node = path_node.get(segment)


def _validate_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}")
