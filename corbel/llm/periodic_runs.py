"""Runs of periodic words: stretches in which a phrase repeats over and over.

Loops of a few words are a common fault of scraped and generated text. A run is a longest possible
stretch whose words repeat with a smallest period q. The search takes the suffixes of a text
in order of their words and unites neighbours by decreasing length of their common prefix, as
Kruskal's algorithm takes edges. Every class keeps its positions in order. When a union makes two
positions neighbours, and their distance is no more than the prefix they share, the words between
them repeat right away: they seed a run, and every run is seeded at its first word.

Only suffixes that share enough words with another one of the same text take part, so ordinary
texts cost little more than sorting their words.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corbel.llm.text_columns import add_from_text

SEPARATORS = r"[\x20\x09-\x0D]+"
#: A run has at least this many words, and at least this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Bytes of text looked at together, exceeded by one text at most.
SLAB_BYTES = 1 << 22

_RUNS = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))


def _refined(rank: np.ndarray, ends: np.ndarray, among: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order suffixes by twice ``width`` words, given their ranks by ``width`` words.

    Returns the suffixes ``among`` in their new order, all ranks, and which of the suffixes still share theirs.
    """
    ahead = among + width
    following = np.where(ahead < ends[among], rank[np.minimum(ahead, len(rank) - 1)] + 1, 0)
    key = rank[among] * (len(rank) + 1) + following
    order = np.argsort(key, kind="stable")
    among, key = among[order], key[order]
    old = rank[among]
    places = np.arange(len(among))
    group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], places, 0))
    new_group = np.r_[True, key[1:] != key[:-1]]
    first = np.maximum.accumulate(np.where(new_group, places, 0))
    rank = rank.copy()
    rank[among] = old + first - group
    shared = ~(new_group & np.r_[new_group[1:], True])
    return among, rank, shared


def common_prefixes(words: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the order of suffixes that share ``least`` words or more, and how many they share.

    ``words`` are numbers, text after text; suffixes end with their text, and only those of one text
    are compared.
    """
    size = len(words)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    ends = bounds[1:][text]
    key = text * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(key, kind="stable")
    new_group = np.r_[True, key[order][1:] != key[order][:-1]][:size]
    rank = np.empty(size, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new_group, np.arange(size), 0))
    among = order[~(new_group & np.r_[new_group[1:], True][:size])]
    ranks = [rank]
    width = 1
    while 2 * width <= least and len(among):  # a suffix alone in its class shares too little
        among, rank, shared = _refined(rank, ends, among, width)
        among = among[shared]
        ranks.append(rank)
        width *= 2
    open_suffixes = among
    while len(open_suffixes):
        open_suffixes, rank, shared = _refined(rank, ends, open_suffixes, width)
        open_suffixes = open_suffixes[shared]
        ranks.append(rank)
        width *= 2
    among = among[np.argsort(rank[among])]
    left, right = among[:-1], among[1:]
    same_text = text[left] == text[right]
    left, right = left[same_text], right[same_text]
    shared_words = np.zeros(len(left), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = left + shared_words, right + shared_words
        inside = (a < ends[left]) & (b < ends[right])
        same = inside & (ranks[level][np.minimum(a, size - 1)] == ranks[level][np.minimum(b, size - 1)])
        shared_words += same * (1 << level)
    enough = shared_words >= least
    return left[enough], right[enough], shared_words[enough]


def _new_neighbours(large: list[int], small: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs that stand next to each other once ``small`` joins ``large``, one from either; then joins them."""
    at = 0
    for i, position in enumerate(small):
        at = bisect_left(large, position, at)
        if at and (i == 0 or small[i - 1] < large[at - 1]):
            yield large[at - 1], position
        if at < len(large) and (i + 1 == len(small) or large[at] < small[i + 1]):
            yield position, large[at]
    if len(small) < 8:
        for position in small:
            insort(large, position)
    else:
        large += small
        large.sort()


def find_runs(words: np.ndarray, bounds: np.ndarray, least_words: int, least_periods: int) -> np.ndarray:
    """Rows of start (in ``words``), length and period: all runs of every text, in order of start and period."""
    least = -(-least_words * (least_periods - 1) // least_periods)
    left, right, shared = common_prefixes(words, bounds, least)
    order = np.argsort(-shared, kind="stable")
    starts = set(bounds.tolist())
    parent: dict[int, int] = {}
    positions: dict[int, list[int]] = {}
    runs = []

    def root_of(suffix: int) -> int:
        root = suffix
        while (above := parent.setdefault(root, root)) != root:
            root = above
        while parent[suffix] != root:
            parent[suffix], suffix = root, parent[suffix]
        return root

    for a, b, prefix in zip(left[order].tolist(), right[order].tolist(), shared[order].tolist()):
        large, small = root_of(a), root_of(b)
        if len(positions.setdefault(large, [large])) < len(positions.setdefault(small, [small])):
            large, small = small, large
        parent[small] = large
        for first, second in _new_neighbours(positions[large], positions.pop(small)):
            period = second - first
            if period * (least_periods - 1) <= prefix and prefix + period >= least_words:
                if first in starts or words[first - 1] != words[second - 1]:
                    runs.append((first, prefix + period, period))
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), dtype=np.int64).reshape(-1, 3)


def _slab_columns(texts: pa.Array, least_words: int, least_periods: int) -> tuple[pa.Array, pa.Array]:
    split = pc.split_pattern_regex(pc.fill_null(texts.cast(pa.string()), ""), SEPARATORS)
    flat = split.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    bounds = np.r_[0, np.cumsum(filled)][np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy())]]
    flat = flat.filter(pa.array(filled))
    words = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = find_runs(words, bounds, least_words, least_periods)
    # words after the first period of a run are what it repeats
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    kept_bounds = np.r_[0, np.cumsum(kept)][bounds]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), flat.filter(pa.array(kept))), " ")
    edges = np.searchsorted(runs[:, 0], bounds)
    starts = runs[:, 0] - np.repeat(bounds[:-1], np.diff(edges))
    rows = pa.StructArray.from_arrays([pa.array(starts), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(_RUNS.value_type))
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), rows), collapsed


def periodic_runs(
    rows: DataFrame,
    text: str,
    keep: list[str] | None = None,
    least_words: int = LEAST_WORDS,
    least_periods: int = LEAST_PERIODS,
) -> DataFrame:
    """``rows`` with ``runs`` and ``collapsed`` of column ``text``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of every run of at least
    ``least_words`` words and ``least_periods`` (2 or more) periods, by start, then period. ``collapsed`` holds the
    text's words without those that a run contains after its first period, joined by single spaces. Words are
    whatever ASCII white space separates and compare exactly. A NULL or empty text has no runs and collapses to
    an empty one. ``keep`` names the columns to carry along (all by default); columns already named like the
    new ones are replaced.
    """
    if least_periods < 2:
        raise ValueError("a run has two periods or more")

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        sizes = np.r_[0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))]
        runs, collapsed = [pa.array([], _RUNS)], [pa.array([], pa.string())]
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + SLAB_BYTES, side="right")) - 1)
            found, shorter = _slab_columns(texts[first:last], least_words, least_periods)
            runs.append(found)
            collapsed.append(shorter)
            first = last
        return {"runs": pa.concat_arrays(runs), "collapsed": pa.concat_arrays(collapsed)}

    added = StructType.fromDDL("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return add_from_text(rows, text, added, compute, keep)


def run_report(documents: DataFrame) -> DataFrame:
    """Per ``doc_id``: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    The longest run is the one with most words; of several the first, then the one of smallest period.
    ``exponent_milli`` is its number of periods in thousandths. Without a run its columns are NULL.
    """
    found = periodic_runs(documents, "text", keep=["doc_id"])
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("minus_length"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = found.select("doc_id", "runs", "collapsed", F.array_min(order).alias("longest"), F.array_join(lines, "").alias("lines"))
    length = -F.col("longest.minus_length")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        length.alias("length"),
        "longest.period",
        F.expr("1000 * -longest.minus_length div longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
