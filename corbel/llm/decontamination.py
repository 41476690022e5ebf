"""Benchmark passages in training documents, found through a positional inverted index.

The index has one row per segment, a few million words of whole documents, and holds for
every benchmark term of the segment the sorted positions where it occurs. It is written to
the shared folder and then searched, so a lost executor costs one segment at most.

A passage of consecutive benchmark words is looked up from its rarest term in the segment:
that term's positions, less its offset in the passage, are the places where the passage
could begin. The lists of the other terms, offset in the same way, are intersected with
these places from rare to frequent. What is left are exact matches.

A proximity match lets a share of the words be missing or stand a few places off. It is looked
up from one rare term more than may be missing, as one of these must be there, and from every
place where the passage could then begin. So matches do not depend on a segment's other documents.

Benchmark items are read in blocks of bounded size, so any number of them can be searched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corbel.llm.text_hashing import ALPHANUMERIC, hash_words
from corbel.session import fresh_path
from corbel.sources.tables import read_table

#: Words of benchmark text searched at once; this bounds what every task is sent.
BLOCK_BYTES = 16 << 20
#: Bits of the filter of benchmark terms sent to the indexing tasks, whatever their number.
FILTER_BITS = 22
#: Documents in a segment.
SEGMENT_DOCUMENTS = 4096
#: Places examined at once for proximity matches; this bounds the memory they take.
PLACES = 1 << 20

INDEX_SCHEMA = (
    "segment string, doc_ids array<long>, text_keys array<long>, lengths array<long>, "
    "terms binary, counts binary, positions binary"
)


_MATCHES = pa.schema(
    {
        "segment": pa.string(),
        "ordinal": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "items": pa.list_(pa.string()),
        "near_items": pa.list_(pa.string()),
    }
)
MATCH_SCHEMA = (
    "segment string, ordinal long, spans array<struct<start:long,end:long>>, "
    "items array<string>, near_items array<string>"
)


def _slot(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _index_segments(term_filter: np.ndarray, gap: int):
    """Build the index of each batch; documents lie ``gap`` places apart, which no passage bridges."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SEGMENT_DOCUMENTS):
                batch = whole.slice(at, SEGMENT_DOCUMENTS)
                words, lengths = hash_words(batch.column(2), ALPHANUMERIC)
                positions = np.arange(len(words)) + np.repeat(np.arange(1, len(lengths) + 1) * gap, lengths)
                kept = term_filter[_slot(words)]
                words, positions = words[kept], positions[kept]
                order = np.argsort(words, kind="stable")
                words, positions = words[order], positions[order]
                begins = np.flatnonzero(np.r_[True, words[1:] != words[:-1]]) if len(words) else np.zeros(0, np.int64)
                blob = lambda a, kind: pa.array([a.astype(kind).tobytes()], pa.binary())
                yield pa.record_batch(
                    {
                        "segment": pa.array([uuid.uuid4().hex]),
                        "doc_ids": pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                        "text_keys": pa.array([batch.column(1).to_pylist()], pa.list_(pa.int64())),
                        "lengths": pa.array([lengths.tolist()], pa.list_(pa.int64())),
                        "terms": blob(words[begins], np.uint64),
                        "counts": blob(np.diff(np.r_[begins, len(words)]), np.int64),
                        "positions": blob(positions, np.int32),
                    }
                )

    return index


def windows_of(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``terms`` (one row of ``size`` hashes per window), the ``width`` and the item of each window.

    A text of fewer words, but not none, is one window of that width.
    """
    words, counts = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(counts)), number)
    within = np.arange(len(item)) - np.repeat(np.cumsum(number) - number, number)
    start = np.repeat(np.cumsum(counts) - counts, number) + within
    padded = np.r_[words, np.zeros(size, np.uint64)]
    return padded[start[:, None] + np.arange(size)], np.minimum(counts[item], size), item


def search_segment(segment: dict, windows: tuple, slop: int, near_share: float) -> tuple[np.ndarray, ...]:
    """Exact matches (start, window) and proximity matches (place of one of the words, window) within one segment."""
    terms, width, _ = windows
    vocabulary, counts, positions = segment["terms"], segment["counts"], segment["positions"]
    none = np.zeros(0, np.int64)
    if len(vocabulary) == 0 or len(terms) == 0:
        return none, none, none, none
    size = terms.shape[1]
    used = np.arange(size) < width[:, None]
    place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    present = (vocabulary[place] == terms) & used
    frequency = np.where(present, counts[place], 0)
    rarity = np.argsort(np.where(used, np.where(present, frequency, -1), np.iinfo(np.int64).max), axis=1, kind="stable")
    edges = np.r_[0, np.cumsum(counts)]
    shift = size + 2 * slop
    term_at = np.full(int(positions.max()) + 2 * shift + 2, -1, dtype=np.int64)
    term_at[positions + shift] = np.repeat(np.arange(len(vocabulary)), counts)

    def candidates(window: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each window would begin, were the term at ``offset`` in its place."""
        term = place[window, offset]
        many = counts[term]
        flat = np.arange(many.sum()) + np.repeat(edges[term] - np.cumsum(many) + many, many)
        return positions[flat] - np.repeat(offset, many), np.repeat(window, many)

    complete = np.flatnonzero(present.sum(axis=1) == width)
    start, window = candidates(complete, rarity[complete, 0])
    for step in range(1, size):
        offset = rarity[window, step]
        at = np.minimum(start + offset + shift, len(term_at) - 1)
        kept = (offset >= width[window]) | ((start + shift >= 0) & (term_at[at] == place[window, offset]))
        start, window = start[kept], window[kept]

    enough = np.ceil(near_share * width).astype(np.int64)
    partly = present.sum(axis=1) >= enough
    rare = np.arange(size) <= (width - enough)[:, None]
    source, rank = np.nonzero(rare & partly[:, None] & np.take_along_axis(present, rarity, axis=1))
    source_offset = rarity[source, rank]
    many = counts[place[source, source_offset]]
    near, near_window = [none], [none]
    for part in np.split(np.arange(len(source)), np.flatnonzero(np.diff(np.cumsum(many) // PLACES)) + 1):
        at, of = candidates(source[part], source_offset[part])
        word = at + np.repeat(source_offset[part], many[part])
        once = np.unique(at * len(terms) + of, return_index=True)[1]
        at, of, word = at[once], of[once], word[once]
        found = np.zeros((2 * slop + 1, len(at)), dtype=np.int64)  # for each start within slop of ``at``
        for step in range(size):
            offset = rarity[of, step]
            term = np.where(present[of, offset], place[of, offset], -2)
            hits = np.stack([term_at[at + offset + off + shift] == term for off in range(-2 * slop, 2 * slop + 1)])
            for i in range(2 * slop + 1):
                found[i] += hits[i : i + 2 * slop + 1].any(axis=0)
            kept = found.max(axis=0) + np.maximum(width[of] - step - 1, 0) >= enough[of]
            at, of, word, found = at[kept], of[kept], word[kept], found[:, kept]
        near.append(word)
        near_window.append(of)
    return start, window, np.concatenate(near), np.concatenate(near_window)


def _search(windows: tuple, item_ids: list[str | None], gap: int, slop: int, near_share: float):
    width, item = windows[1], windows[2]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"])
                starts = np.cumsum(lengths + gap) - lengths
                segment = {
                    "terms": np.frombuffer(row["terms"], np.uint64),
                    "counts": np.frombuffer(row["counts"], np.int64),
                    "positions": np.frombuffer(row["positions"], np.int32).astype(np.int64),
                }
                begin, window, near, near_window = search_segment(segment, windows, slop, near_share)
                document = np.searchsorted(starts, begin, side="right") - 1
                near_document = np.searchsorted(starts, near, side="right") - 1
                order = np.lexsort((begin, document))
                groups: dict[int, tuple[list, set, set]] = {}
                for d, b, w in zip(document[order].tolist(), begin[order].tolist(), window[order].tolist()):
                    spans, items, _ = groups.setdefault(d, ([], set(), set()))
                    b -= int(starts[d])
                    end = b + int(width[w])
                    if spans and b <= spans[-1][1]:
                        spans[-1][1] = max(end, spans[-1][1])
                    else:
                        spans.append([b, end])
                    items.add(item_ids[item[w]])
                for d, w in set(zip(near_document.tolist(), near_window.tolist())):
                    groups.setdefault(d, ([], set(), set()))[2].add(item_ids[item[w]])
                hits = sorted(groups)
                yield pa.RecordBatch.from_pydict(
                    {
                        "segment": [row["segment"]] * len(hits),
                        "ordinal": hits,
                        "spans": [[{"start": a, "end": b} for a, b in groups[d][0]] for d in hits],
                        "items": [sorted(groups[d][1] - {None}) for d in hits],
                        "near_items": [sorted(groups[d][2] - {None}) for d in hits],
                    },
                    schema=_MATCHES,
                )

    return search


def _blocks(benchmark: DataFrame) -> Iterator[list]:
    """The benchmark's items in parts of bounded size."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    volume = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = int(volume // BLOCK_BYTES) + 1
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()


def find_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2, near_share: float = 0.8
) -> DataFrame:
    """Benchmark passages in each row of ``documents``.

    Returns ``doc_id, text_key`` (the text's ``xxhash64``), ``n_words``, ``spans`` (merged word
    ranges, end exclusive, covered by exact matches of ``window`` consecutive item words),
    ``items`` (ids of items with an exact match) and ``near_items`` (ids of items of which a
    window has ``near_share`` of its words within ``slop`` places of where they belong, exact
    matches included). Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with A-Z as a-z. An item of fewer words is one window; an item or document
    without words or text matches nothing. An item without an id has its matches in ``spans``
    only. Repeated rows are judged each on its own; items that share an id count once.
    """
    spark = documents.sparkSession
    gap = window + 2 * slop + 1
    term_filter = np.zeros(1 << FILTER_BITS, dtype=bool)
    for rows in _blocks(benchmark):
        term_filter[_slot(hash_words(pa.array([r.text for r in rows], pa.string()), ALPHANUMERIC)[0])] = True
    path = fresh_path(spark, "passage-index")
    documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _index_segments(term_filter, gap), INDEX_SCHEMA
    ).write.parquet(path)
    index = spark.read.schema(INDEX_SCHEMA).parquet(path)

    found = None
    for rows in _blocks(benchmark):
        search = _search(windows_of([r.text for r in rows], window), [r.item_id for r in rows], gap, slop, near_share)
        part = index.drop("doc_ids", "text_keys").mapInArrow(search, MATCH_SCHEMA)
        found = part if found is None else found.unionByName(part)
    union = lambda column: F.array_sort(F.array_distinct(F.flatten(F.collect_list(column))))
    matches = found.groupBy("segment", "ordinal").agg(
        union("spans").alias("spans"), union("items").alias("items"), union("near_items").alias("near_items")
    )
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "text_keys", "lengths")).alias("ordinal", "row"))
    empty = F.array().cast("array<string>")
    return (
        rows.join(matches, ["segment", "ordinal"], "left")
        .select(
            F.col("row.doc_ids").alias("doc_id"),
            F.col("row.text_keys").alias("text_key"),
            F.col("row.lengths").alias("n_words"),
            F.coalesce(_merged("spans"), F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
            F.coalesce("items", empty).alias("items"),
            F.coalesce("near_items", empty).alias("near_items"),
        )
    )


def _merged(spans: str):
    """Sorted word ranges with overlapping and touching ones joined."""
    return F.expr(
        f"""aggregate({spans}, CAST(array() AS array<struct<start:bigint,end:bigint>>), (done, s) ->
            CASE WHEN size(done) > 0 AND s.start <= element_at(done, -1).end
            THEN concat(slice(done, 1, size(done) - 1), array(named_struct(
                'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end))))
            ELSE concat(done, array(s)) END)"""
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark hits of every document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near_items``."""
    found = find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def without_benchmark_passages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """``documents`` without those that hold a passage of the ``benchmark`` table under ``root``."""
    hits = (
        find_passages(documents, read_table(spark, root, "benchmark"))
        .where("size(spans) > 0")
        .select("doc_id", "text_key")
        .distinct()
    )
    same = F.col("rows.doc_id").eqNullSafe(F.col("hits.doc_id")) & (F.xxhash64("rows.text") == F.col("hits.text_key"))
    return documents.alias("rows").join(hits.alias("hits"), same, "left_anti")
