"""Repeated and nearly repeated lines removed from documents, the earliest kept.

Two lines are near copies if one edit of a whole word (put in, left out or replaced) turns one
into the other, or if it takes no more edits than one for every ``WORDS_PER_EDIT`` words of the
shorter line. Those one edit apart are found by a deletion-neighbourhood join: every line emits, as hashed
keys, its own words and its words with each one left out in turn. Lines with an equal key
are at most one edit apart if one of them is the key itself, or if both left out the word at
the same place. Each group of equal keys is only asked for its earliest line, so a line found
in many forms costs no pairs, and the edit distance to that line is then verified on the words.

Most lines have no near copy. One edit leaves the first or the second half of a line as it
was, so only lines that share a half with another one emit their variants.

Long lines that are left are compared by their runs of three words. An edit changes three runs at
most, so if all runs are put in one order, near copies have ``k`` in common among the first
``3 * edits + k`` of each. The order begins with rare runs, which keeps a passage that many lines
quote from bringing these together. Only lines that share as many runs with others as a near copy
would go on. They meet by runs of six words, of which near copies share one in the same way. Every line is first
compared with the earliest one of each run, which leaves hardly more than one line of each family of near copies.
Those that are left are then compared with each other, run by run, in blocks of bounded size.

Most lines that meet only quote the same passage. An edit changes the number of times that words occur by
two at most, so a tally of the words of each line tells these apart before any text is compared.

What lines share is found from packed hashes, nine bytes for each half or run, dealt out by hash. The
texts of lines that share enough are then taken out of the documents once, and all later steps read only those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from corbel.llm.text_columns import free_name, slabs
from corbel.llm.text_hashing import NON_SPACE, deletion_hashes, hash_words, mix, ngram_hashes, stretch_hashes
from corbel.session import fresh_path
from corbel.sources.tables import read_table

#: Lines of fewer words only go if an earlier one is equal: a single edit makes another line of them.
LEAST_WORDS = 5
#: Bits of a filter of lines or runs, sent to all tasks whatever their number.
FILTER_BITS = 26

#: Longer lines may differ by one more edit for every so many words.
WORDS_PER_EDIT = 10
#: Words in a run, of which near copies share many, and in a long one, of which they share one and others hardly any.
RUN, LONG_RUN = 3, 6
#: Bits by which common runs are told from rare ones.
RANK_BITS = 22
#: One document in so many is read to tell common runs from rare ones.
SAMPLE = 64
#: Pairs that are compared together for every line of a run, in thousands (0: one); longer groups are dealt out in blocks.
PAIRS_PER_ROW = 1
#: Lines and runs that are compared together on average at most.
BUCKET_ROWS = 20_000
#: Counters in the tally of a line's words.
TALLY = 64

_WHOLE = -1


def _lines(texts: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Of all lines of at least ``least`` words: text, words one after another, their counts, and the lines."""
    parts = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = parts.flatten()
    sizes = np.diff(np.asarray(parts.offsets))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    words, counts = hash_words(lines, NON_SPACE)
    long = counts >= least
    return owner[long], words[np.repeat(long, counts)], counts[long], lines.filter(pa.array(long))


def _line_keys(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    ends = np.cumsum(counts)
    return stretch_hashes(words, ends - counts, ends).view(np.int64)


def _half_keys(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Four keys per line; two lines one edit apart have one in common.

    The halves are those of a line of the same length and of one that is a word shorter.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    keys = []
    for length in (counts, counts - 1):
        half = length // 2
        for kind, (a, b) in enumerate(((starts, starts + half), (ends - (length - half), ends))):
            keys.append(mix(stretch_hashes(words, a, b) + (2 * length + kind).astype(np.uint64)))
    return np.stack(keys, axis=1).view(np.int64)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of all lines of each text, NULL for blank ones."""
    for batch in slabs(batches, 2):
        owner, words, counts, _ = _lines(batch.column(2), 0)
        bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
        keys = pa.ListArray.from_arrays(pa.array(bounds), pa.array(_line_keys(words, counts), mask=counts == 0))
        yield pa.record_batch({"doc_id": batch.column(0), "text_key": batch.column(1), "keys": keys})


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _filter_of(keys: DataFrame) -> np.ndarray:
    """A bit for every key of ``keys``; its size does not depend on their number."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    rows = keys.groupBy(F.shiftright(slot, 5).cast("int").alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, CAST(shiftrightunsigned(key, {64 - FILTER_BITS}) & 31 AS INT)))").alias("bits")
    )
    table = rows.toArrow()
    words = np.zeros(1 << (FILTER_BITS - 5), dtype=np.uint32)
    words[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    return words


def _passes(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which keys have their bit set in a filter."""
    slots = _slots(keys)
    return (words[slots >> 5] >> (slots & 31).astype(np.uint32)) & 1 > 0


#: A half or run, the line it is from (the first half of its key), and how many runs a near copy shares (halves: 0).
_PIECE = np.dtype([("piece", "<u4"), ("line", "<u4"), ("needed", "u1")])


def _distinct_lines(texts: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, word counts and keys of the lines of at least ``least`` words, equal ones once."""
    _, words, counts, _ = _lines(texts, least)
    keys = _line_keys(words, counts)
    chosen = np.zeros(len(keys), dtype=bool)
    chosen[np.unique(keys, return_index=True)[1]] = True
    return words[np.repeat(chosen, counts)], counts[chosen], keys[chosen]


def _dealt(kind: np.dtype, columns: list[np.ndarray], hashes: np.ndarray, groups: int) -> pa.RecordBatch:
    """``columns`` as rows of ``kind``, packed and dealt to ``groups`` (a power of two) by hash."""
    group = ((hashes.view(np.uint64) >> np.uint64(32)) & np.uint64(groups - 1)).astype(np.min_scalar_type(groups - 1))
    order = np.argsort(group, kind="stable")
    rows = np.empty(len(order), dtype=kind)
    for name, column in zip(kind.names, columns):
        rows[name] = column[order]
    bounds = np.r_[0, np.cumsum(np.bincount(group, minlength=groups))]
    packed = [rows[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
    return pa.record_batch({"part": np.arange(groups, dtype=np.int32), "rows": pa.array(packed, pa.binary())})


def _groups(rows: DataFrame) -> int:
    """Groups that packed rows are dealt to: a few for each task."""
    return 1 << (int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4 - 1).bit_length()


def _by_group(rows: DataFrame, emit):
    """What ``emit`` packs of ``rows``, by group."""
    return rows.mapInArrow(emit, "part int, rows binary").where("length(rows) > 0").groupBy("part")


def _unpacked(table: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("rows").to_pylist()), dtype=kind)


def _packed(pieces_of, groups: int):
    """Pieces of all lines, packed."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches):
            pieces, lines, needed = pieces_of(batch.column(0))
            columns = [pieces & np.uint64(0xFFFFFFFF), lines.view(np.uint64) >> np.uint64(32), np.minimum(needed, 255)]
            yield _dealt(_PIECE, columns, pieces, groups)

    return emit


def _shared_pieces(table: pa.Table) -> pa.Table:
    """Of one group, how many halves and how many runs every line shares with other lines."""
    rows = _unpacked(table, _PIECE)
    order = np.argsort((rows["piece"].astype(np.uint64) << np.uint64(32)) | rows["line"])
    piece, line, needed = (rows[name][order] for name in _PIECE.names)
    fresh = np.r_[True, (piece[1:] != piece[:-1]) | (line[1:] != line[:-1])]
    piece, line, needed = piece[fresh], line[fresh], needed[fresh]
    again = piece[1:] == piece[:-1]
    shared = np.r_[again, False] | np.r_[False, again]
    kinds, times = np.unique((line[shared].astype(np.int64) << 8) | needed[shared], return_counts=True)
    return pa.table({"line": kinds >> 8, "needed": (kinds & 255).astype(np.int32), "times": times.astype(np.int64)})


def _likely_lines(texts: DataFrame, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filters of the lines that share a half with another line, and of those that share as many runs as near copies do."""
    packed = _by_group(texts, _packed(_halves_and_runs(ranks), _groups(texts)))
    shared = packed.applyInArrow(_shared_pieces, "line long, needed int, times long")
    likely = shared.groupBy("line", "needed").agg(F.sum("times").alias("times")).where("times >= needed")
    likely = _stored(likely.select(F.shiftleft("line", 32).alias("key"), "needed"), "likely-lines")
    return _filter_of(likely.where("needed = 0")), _filter_of(likely.where("needed > 0"))


def _texts_of(wanted: np.ndarray):
    """Key and text of the lines in the filter ``wanted``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches):
            _, words, counts, lines = _lines(batch.column(0), LEAST_WORDS)
            keys = _line_keys(words, counts)
            first = np.unique(keys, return_index=True)[1]
            first = first[_passes(keys[first], wanted)]
            yield pa.record_batch({"key": keys[first], "words": lines.take(pa.array(first))})

    return emit


def _chosen_words(batch: pa.RecordBatch, wanted: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, word counts, keys and numbers of the lines ``line, words`` in a filter that have at least ``least`` words."""
    words, counts = hash_words(batch.column(1), NON_SPACE)
    keys = _line_keys(words, counts)
    chosen = _passes(keys, wanted) & (counts >= least)
    return words[np.repeat(chosen, counts)], counts[chosen], keys[chosen], batch.column(0).to_numpy()[chosen]


#: A line as it is (``place`` is ``_WHOLE``), or without its word at ``place``.
_VARIANT = np.dtype([("variant", "<i8"), ("place", "<i4"), ("line", "<i8")])


def _variants(shared: np.ndarray, groups: int):
    """Every variant of each line in the filter, packed: the line itself, and without each of its words."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, 1):
            words, counts, keys, lines = _chosen_words(batch, shared, LEAST_WORDS)
            place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
            variants = np.r_[keys, deletion_hashes(words, counts).view(np.int64)]
            columns = [variants, np.r_[np.full(len(keys), _WHOLE), place], np.r_[lines, np.repeat(lines, counts)]]
            yield _dealt(_VARIANT, columns, variants, groups)

    return emit


def _least(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every value the least of its stretch; ``first`` marks where stretches begin."""
    starts = np.flatnonzero(first)
    return np.repeat(np.minimum.reduceat(values, starts), np.diff(np.r_[starts, len(values)]))


def _one_edit_partners(table: pa.Table) -> pa.Table:
    """For lines with a variant in common with an earlier line that may be one edit away, the earliest such line."""
    rows = _unpacked(table, _VARIANT)
    rows = rows[np.lexsort((rows["place"], rows["variant"]))]
    variant, place, line = (np.ascontiguousarray(rows[name]) for name in _VARIANT.names)
    same_key = np.r_[True, variant[1:] != variant[:-1]]
    same_place = same_key | np.r_[True, place[1:] != place[:-1]]
    whole, none = place == _WHOLE, np.iinfo(np.int64).max
    shorter, longer = _least(np.where(whole, line, none), same_key), _least(np.where(whole, none, line), same_key)
    partner = np.where(whole, longer, np.minimum(_least(line, same_place), shorter))
    return pa.table({"line": line[partner < line], "partner": partner[partner < line]})


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one word put in, left out or replaced turns one line into the other (A-Z as a-z)."""
    a, b = sorted((a.encode().lower().split(), b.encode().lower().split()), key=len)  # at ASCII white space
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def near_copies(a: str, b: str) -> bool:
    """Whether the lines are at most one word's edit apart for every ``WORDS_PER_EDIT`` words of the shorter (A-Z as a-z)."""
    a, b = a.encode().lower().split(), b.encode().lower().split()
    most, goal = min(len(a), len(b)) // WORDS_PER_EDIT, len(b) - len(a)
    reach: dict[int, int] = {}  # for each lead of b over a: words of a matched at most
    for edits in range(most + 1 if abs(goal) <= most else 0):
        further = {}
        for lead in range(-edits, edits + 1):
            i = max(reach.get(lead, -1) + 1, reach.get(lead - 1, -1), reach.get(lead + 1, -1) + 1)
            i = min(i, len(a), len(b) - lead)
            while i < len(a) and i + lead < len(b) and a[i] == b[i + lead]:
                i += 1
            further[lead] = i
        if further.get(goal) == len(a):
            return True
        reach = further
    return False


def _common_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches):
        _, words, counts, _ = _lines(batch.column(0), 2 * WORDS_PER_EDIT)
        both = [_rank_slots(ngram_hashes(words, counts, width)[0], width) for width in (RUN, LONG_RUN)]
        slots, times = np.unique(np.concatenate(both), return_counts=True)
        yield pa.record_batch({"slot": slots, "times": times.astype(np.int64)})


def _rank_slots(runs: np.ndarray, width: int) -> np.ndarray:
    return (runs.view(np.uint64) >> np.uint64(64 - RANK_BITS)).astype(np.int64) + ((width == LONG_RUN) << RANK_BITS)


def _first_runs(words: np.ndarray, counts: np.ndarray, width: int, ranks: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of every line the first ``width * edits + 1 + more`` distinct runs of ``width`` words, rare ones first, and their line."""
    runs, number = ngram_hashes(words, counts, width)
    line = np.repeat(np.arange(len(counts)), number)
    # line, rank and as much of the run as there is room for, in one number that sorts fast
    bits = len(counts).bit_length()
    ranked = (ranks[_rank_slots(runs, width)].astype(np.uint64) << np.uint64(56)) | (runs >> np.uint64(8))
    order = np.argsort((line.astype(np.uint64) << np.uint64(64 - bits)) | (ranked >> np.uint64(bits))) if bits else line
    runs, line = runs[order], line[order]
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (line[1:] != line[:-1])
    runs, line = runs[fresh], line[fresh]
    number = np.bincount(line, minlength=len(counts))
    place = np.arange(len(runs)) - np.repeat(np.cumsum(number) - number, number)
    kept = place <= (width * (counts // WORDS_PER_EDIT) + more)[line]
    return runs[kept], line[kept]


def _halves_and_runs(ranks: np.ndarray):
    """The halves of all lines, and the first runs of long ones with the number that near copies share at least."""

    def pieces_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, counts, keys = _distinct_lines(texts, LEAST_WORDS)
        halves = _half_keys(words, counts).view(np.uint64).ravel()
        long = counts >= 2 * WORDS_PER_EDIT
        of_halves = np.repeat(keys, 4)
        words, counts, keys = words[np.repeat(long, counts)], counts[long], keys[long]
        edits = counts // WORDS_PER_EDIT
        runs, line = _first_runs(words, counts, RUN, ranks, edits)
        # a near copy may be shorter by the edits, and then emits fewer runs itself
        needed = 1 + (counts - edits) // WORDS_PER_EDIT
        distinct = np.bincount(line, minlength=len(keys))
        needed = np.maximum(1, np.minimum(needed, distinct - RUN * edits))
        return np.r_[halves, runs], np.r_[of_halves, keys[line]], np.r_[np.zeros(len(halves), np.int64), needed[line]]

    return pieces_of


_RUN_OF_LINE = np.dtype([("run", "<i8"), ("line", "<i8")])


def _likely_runs(ranks: np.ndarray, likely: np.ndarray, groups: int):
    """The long runs by which near copies are found, for long lines in the filter ``likely``, packed."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, 1):
            words, counts, _, lines = _chosen_words(batch, likely, 2 * WORDS_PER_EDIT)
            runs, line = _first_runs(words, counts, LONG_RUN, ranks, np.zeros_like(counts))
            yield _dealt(_RUN_OF_LINE, [runs.view(np.int64), lines[line]], runs, groups)

    return emit


def _met_in_runs(table: pa.Table) -> pa.Table:
    """The lines of every run but its earliest, which is their ``partner``."""
    rows = _unpacked(table, _RUN_OF_LINE)
    rows = rows[np.argsort(rows["run"])]
    run, line = (np.ascontiguousarray(rows[name]) for name in _RUN_OF_LINE.names)
    partner = _least(line, np.r_[True, run[1:] != run[:-1]])
    later = partner < line
    return pa.table({"run": run[later], "line": line[later], "partner": partner[later]})


def word_tallies(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For every line, how many of its words fall to each of ``TALLY`` counters (255: or more)."""
    slots = np.repeat(np.arange(len(counts)), counts) * TALLY + (words >> np.uint64(32)).astype(np.int64) % TALLY
    return np.minimum(np.bincount(slots, minlength=len(counts) * TALLY), 255).astype(np.uint8).reshape(-1, TALLY)


def may_be_near(tallies: np.ndarray, others: np.ndarray, counts: np.ndarray, other_counts: np.ndarray) -> np.ndarray:
    """Which pairs of lines have tallies that near copies can have."""
    apart = np.abs(tallies.astype(np.int16) - others).sum(axis=1)
    return apart <= 2 * (np.minimum(counts, other_counts) // WORDS_PER_EDIT)


def _tallied(likely: np.ndarray):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, 1):
            words, counts, _, lines = _chosen_words(batch, likely, 2 * WORDS_PER_EDIT)
            tallies = [row.tobytes() for row in word_tallies(words, counts)]
            yield pa.record_batch({"line": lines, "size": counts.astype(np.int64), "tally": pa.array(tallies, pa.binary())})

    return emit


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        line, partner, size, partner_size = (batch.column(i).to_numpy() for i in range(4))
        tallies = [np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, TALLY) for i in (4, 5)]
        kept = may_be_near(*tallies, size, partner_size)
        yield pa.record_batch({"line": line[kept], "partner": partner[kept]})


def _alike_rows(bucket: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``bucket``, sorted by unit and line, with an earlier row each of the same unit whose tally near copies can have."""
    unit, size = (bucket.column(name).to_numpy() for name in ("unit", "size"))
    tallies = np.frombuffer(b"".join(bucket.column("tally").to_pylist()), np.uint8).reshape(-1, TALLY)
    rows = np.arange(len(unit))
    for ahead in range(1, len(unit)):  # every row with the one so far ahead of it
        rows = rows[rows + ahead < len(unit)]
        rows = rows[unit[rows + ahead] == unit[rows]]
        if not len(rows):
            break
        a, b = size[rows + ahead], size[rows]
        early = rows[np.abs(a - b) <= np.minimum(a, b) // WORDS_PER_EDIT]
        early = early[may_be_near(tallies[early + ahead], tallies[early], size[early + ahead], size[early])]
        yield early + ahead, early


_BY_UNIT = [("unit", "ascending"), ("line", "ascending")]


def _alike_in_units(bucket: pa.Table) -> pa.Table:
    """The rows that have a line of the same unit with a tally of near copies."""
    bucket = bucket.sort_by(_BY_UNIT)
    alike = np.zeros(bucket.num_rows, dtype=bool)
    for later, early in _alike_rows(bucket):
        alike[later] = alike[early] = True
    return bucket.select(["unit", "line"]).filter(pa.array(alike))


def _copies_in_units(bucket: pa.Table) -> pa.Table:
    """The lines that have an earlier near copy in this bucket. Two lines are compared in one of the units they share, so that these split the work."""
    bucket = bucket.sort_by(_BY_UNIT)
    unit, units = bucket.column("unit").to_pylist(), [set(u) for u in bucket.column("units").to_pylist()]
    line = bucket.column("line").to_pylist()
    lines, number = np.unique(bucket.column("line").to_numpy(), return_inverse=True)
    texts = bucket.column("words").to_pylist()
    near = np.zeros(len(lines), dtype=bool)
    for later, early in _alike_rows(bucket):
        for a, b in zip(later.tolist(), early.tolist()):
            if not near[number[a]]:
                shared = sorted(units[a] & units[b])
                if shared[(line[a] + line[b]) % len(shared)] == unit[a]:
                    near[number[a]] = near_copies(texts[a], texts[b])
    return pa.table({"line": lines[near]})


def _copies_by_run(runs: DataFrame, tallies: DataFrame, lines: DataFrame) -> DataFrame:
    """``line`` of all lines that share a run in ``runs`` with an earlier near copy.

    A run's lines are dealt out in blocks, and each unit of work holds the lines of one or two of them. Tallies
    tell first which lines of a unit need their texts compared, and each line is returned once for all its copies.
    """
    block = F.lit(max(1, 1000 * PAIRS_PER_ROW))
    same_run = Window.partitionBy("run")
    placed = runs.select(
        "run",
        "line",
        F.floor((F.row_number().over(same_run.orderBy("line")) - 1) / block).alias("own"),
        F.count("*").over(same_run).alias("lines"),
    ).where("lines > 1")
    dealt = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("lines") - 1) / block))).alias("other"))
    units = dealt.select("line", F.xxhash64("run", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))
    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(tasks, runs.count() // BUCKET_ROWS)

    def in_buckets(rows: DataFrame):
        return rows.withColumn("bucket", F.pmod("unit", F.lit(buckets))).repartition(tasks, "bucket").groupBy("bucket")

    alike = _stored(in_buckets(units.join(tallies, "line")).applyInArrow(_alike_in_units, "unit long, line long"), "line-pairs")
    compared = alike.groupBy("line").agg(F.collect_set("unit").alias("units")).join(tallies, "line").join(lines, "line")
    return in_buckets(compared.withColumn("unit", F.explode("units"))).applyInArrow(_copies_in_units, "line long").distinct()


def _verified_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [near_copies(a, b) for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.record_batch({"line": batch.column(0).filter(pa.array(kept, pa.bool_()))})


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [one_edit_apart(a, b) for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.record_batch({"line": batch.column(0).filter(pa.array(kept, pa.bool_()))})


def _without_lines(at: int):
    """Take the lines that the last column lists out of column ``at``."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, dropped in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                if dropped:
                    gone = set(dropped)
                    text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
                texts.append(text)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.record_batch(columns, names=batch.schema.names[:-1])

    return emit


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _run_ranks(texts: DataFrame) -> np.ndarray:
    """How often runs occur in a sample, by hash: an order for them, in which common ones come last."""
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0).mapInArrow(_common_runs, "slot long, times long")
    common = sample.groupBy("slot").agg(F.sum("times").alias("times")).where("times > 1").toArrow()
    ranks = np.zeros(2 << RANK_BITS, dtype=np.uint8)
    ranks[common.column("slot").to_numpy()] = np.minimum(common.column("times").to_numpy(), 255)
    return ranks


def _with_texts(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """``line, words, partner_words`` of pairs ``line, partner``."""
    partners = lines.select(F.col("line").alias("partner"), F.col("words").alias("partner_words"))
    return pairs.join(lines, "line").join(partners, "partner").select("line", "words", "partner_words")


def _long_near_copies(lines: DataFrame, gone: DataFrame, ranks: np.ndarray, likely: np.ndarray) -> DataFrame:
    """``line`` of long lines with an earlier near copy, sought among the lines in the filter ``likely`` but not in ``gone``.

    Of the lines that are left no two are near copies.
    """
    lines = lines.join(gone, "line", "left_anti")
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    tallies = _stored(lines.mapInArrow(_tallied(likely), "line long, size long, tally binary"), "line-tallies")
    runs = _by_group(lines, _likely_runs(ranks, likely, _groups(lines)))
    met = _stored(runs.applyInArrow(_met_in_runs, "run long, line long, partner long"), "line-runs")
    alike = (
        met.select("line", "partner")
        .distinct()
        .join(tallies, "line")
        .join(tallies.toDF("partner", "partner_size", "partner_tally"), "partner")
        .select("line", "partner", "size", "partner_size", "tally", "partner_tally")
        .mapInArrow(_alike, "line long, partner long")
    )
    pairs = _with_texts(_stored(alike, "line-pairs"), lines)
    # few rows, but each takes long: they are spread over all tasks
    near = _stored(pairs.repartition(tasks).mapInArrow(_verified_copies, "line long").distinct(), "line-copies")
    left = _stored(met.select("run", "line").join(near, "line", "left_anti"), "line-runs")
    return near.unionByName(_stored(_copies_by_run(left, tallies, lines), "line-copies"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, lines``: the numbers of the lines to drop, for rows that have any.

    ``text_key`` is the text's ``xxhash64``. Documents count in the order of their ``doc_id``
    (NULL last) and then of ``text_key``, so rows equal in both keep the same lines.
    """
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").alias("text"))
    profiles = keyed.mapInArrow(
        _profile, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, text_key long, keys array<long>"
    )
    once = _stored(profiles, "line-profiles").groupBy("doc_id", "text_key").agg(F.first("keys").alias("keys"))
    # ids that rise over sorted documents put lines in the order of their places
    ordered = once.orderBy(F.col("doc_id").isNull(), "doc_id", "text_key").select("doc_id", "text_key", F.posexplode("keys").alias("number", "key"))
    lines = _stored(ordered.withColumn("place", F.monotonically_increasing_id()).where("key IS NOT NULL"), "line-places")
    firsts = _stored(lines.groupBy("key").agg(F.min("place").alias("line"), F.count("*").alias("copies")), "line-firsts")
    texts = documents.select("text")
    ranks = _run_ranks(texts)
    candidates, likely = _likely_lines(texts, ranks)

    # lines that share enough with another one to be compared
    shared = texts.mapInArrow(_texts_of(candidates | likely), "key long, words string").groupBy("key").agg(F.min("words").alias("words"))
    shared = _stored(shared.join(firsts, "key").select("line", "words"), "line-texts")

    variants = _by_group(shared, _variants(candidates, _groups(shared)))
    earliest = variants.applyInArrow(_one_edit_partners, "line long, partner long").groupBy("line").agg(F.min("partner").alias("partner"))
    near = _stored(_with_texts(earliest, shared).mapInArrow(_verified, "line long"), "line-near")
    near = near.unionByName(_long_near_copies(shared, near, ranks, likely)).withColumn("near", F.lit(True))
    # these have one row for each key, so hashed they fit in a task and the lines need no sorting
    verdicts = firsts.join(near.hint("shuffle_hash"), "line", "left").where("near OR copies > 1").select("key", "near", F.col("line").alias("first"))
    return (
        lines.join(_stored(verdicts, "line-verdicts").hint("shuffle_hash"), "key")
        .where("near OR place != first")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list("number").alias("lines"))
    )


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated and nearly repeated lines taken out of ``text``, and their number in ``n_dropped``.

    Of lines that are equal, but for white space and the case of A-Z, the earliest stays. A
    line also goes if an earlier one is a single word's edit away and both have ``LEAST_WORDS`` words
    or more, or if an earlier one differs by no more than a word in ``WORDS_PER_EDIT``. Blank lines always stay, and so do NULL and empty texts. Other columns are kept; one
    already named ``n_dropped`` is replaced.
    """
    own = [c for c in documents.columns if c != "n_dropped"]
    dropped, rows = repeated_lines(documents).alias("dropped"), documents.select(own).alias("rows")
    same = F.col("rows.doc_id").eqNullSafe(F.col("dropped.doc_id")) & (F.xxhash64("rows.text") == F.col("dropped.text_key"))
    count = F.coalesce(F.size("dropped.lines"), F.lit(0)).alias("n_dropped")
    source = rows.join(dropped, same, "left").select(*[F.col(f"rows.`{c}`") for c in own], count, F.col("dropped.lines").alias(free_name(own)))
    return source.mapInArrow(_without_lines(own.index("text")), StructType(source.schema.fields[:-1]))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its remaining ``text``: ``doc_id, text, n_dropped``."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def with_fresh_lines(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """``documents`` without repeated lines; those of which nothing is left go, and ``n_chars`` follows the text."""
    cleaned = drop_repeated_lines(documents).where("n_dropped = 0 OR length(trim(text)) > 0")
    if "n_chars" in documents.columns:
        count = F.length("text").cast(documents.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_dropped") > 0, count).otherwise(F.col("n_chars")))
    return cleaned.select(documents.columns)
