"""Groups of near-duplicate documents by an exact Jaccard join over word n-grams.

Two documents link when their sets of distinct n-grams overlap by at least ``similarity``
(intersection over union); the groups are the connected components of those links. The
join finds every link, whatever the size of a group:

1. *Shared n-grams.* n-grams travel as packed arrays, dealt by hash, to find those that
   lie in two different sets. Only they can contribute to an overlap, so a document whose
   shared n-grams are fewer than the overlap it needs has no partner and stops here.
   n-grams that repeat within a batch of documents are settled on the spot and only
   announced to the others, so a passage found everywhere does not pile up in one task.
2. *Families.* In any common order, two linked sets must have an n-gram in common among the
   first few of each. Connecting sets through those n-grams yields families that no link
   leaves. Frequent n-grams come last, so a passage that many documents quote doesn't join
   their families. A large family is cut into blocks, and each pair of blocks is one unit of work.
3. *Prefix-tree join.* A unit stores its sets, in one global order of n-grams, in a trie
   and walks it once for all probing sets together. Sets with a common beginning share the
   overlaps counted so far, and a subtree is left as soon as no probe can still reach the
   required overlap with what remains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corbel.llm.text_hashing import NON_SPACE, hash_words, mix, ngram_hashes
from corbel.operators.graph import connected_components
from corbel.session import fresh_path
from corbel.sources.tables import read_table

#: Text handled at once by a task, in documents; postings name a document by 16 bits.
BATCH_DOCUMENTS = 4096
#: Bytes of text whose n-grams one task gathers when looking for shared ones.
BYTES_PER_BUCKET = 16 << 20
#: Sets and n-grams in one block of a large family; a unit of work holds two blocks.
BLOCK_SETS = 1000
BLOCK_NGRAMS = 1_000_000
#: n-grams in two to this power of sets or more are frequent.
FREQUENT_LEVEL = 3

_MANY = np.uint16(65535)


def _distinct_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct n-gram hashes of every text, one after another, and their numbers."""
    grams, counts = ngram_hashes(*hash_words(texts, NON_SPACE), n)
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        grams[start:end].sort()
    keep = np.ones(len(grams), dtype=bool)
    keep[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[keep], np.bincount(owner[keep], minlength=len(counts))


def _set_keys(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit key per set, equal for equal sets."""
    sums = np.zeros(len(grams) + 1, dtype=np.uint64)
    np.cumsum(mix(grams), out=sums[1:])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _set_profiles(n: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, sizes = _distinct_ngrams(batch.column(2), n)
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "text_key": batch.column(1),
                    "n_shingles": sizes.astype(np.int64),
                    "set_key": _set_keys(grams, sizes),
                }
            )

    return profile


def _postings(n: int, buckets: int):
    """Pack the n-grams of each batch by bucket; ``known`` rows hold those already seen in two sets."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_DOCUMENTS):
                grams, sizes = _distinct_ngrams(whole.column(0).slice(at, BATCH_DOCUMENTS), n)
                keys, first = np.unique(_set_keys(grams, sizes), return_index=True)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                place = np.full(len(sizes), -1)
                place[first] = np.arange(len(first))
                place = place[owner]
                grams, place = grams[place >= 0], place[place >= 0]
                if len(grams) == 0:
                    continue
                order = np.argsort(grams)
                grams, place = grams[order], place[order].astype(np.uint16)
                begins = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
                runs = np.diff(np.r_[begins, len(grams)])
                known = np.repeat(runs > 1, runs)
                spread = int(keys[0]) % buckets
                rows = [(spread, True, grams[known], place[known])] if known.any() else []
                alone = begins[runs == 1]
                several = grams[begins[runs > 1]]
                sent = np.r_[grams[alone], several]
                marks = np.r_[place[alone], np.full(len(several), _MANY)].astype(np.uint16)
                bucket = (sent % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                for b in np.flatnonzero(np.diff(edges)):
                    part = order[edges[b] : edges[b + 1]]
                    rows.append((int(b), False, sent[part], marks[part]))
                for bucket_id, is_known, tokens, sets in rows:
                    used, sets_used = np.unique(sets[sets != _MANY], return_inverse=True)
                    local = np.full(len(sets), _MANY, dtype=np.uint16)
                    local[sets != _MANY] = sets_used
                    low = tokens >> np.uint64(16)
                    yield pa.record_batch(
                        {
                            "bucket": pa.array([bucket_id], pa.int64()),
                            "known": pa.array([is_known]),
                            "high": pa.array([(low >> np.uint64(32)).astype(np.uint16).tobytes()]),
                            "low": pa.array([low.astype(np.uint32).tobytes()]),
                            "sets": pa.array([local.tobytes()]),
                            "keys": pa.array([keys[used].tobytes()]),
                        }
                    )

    return pack


def _shared(table: pa.Table) -> pa.Table:
    """The (set, n-gram) pairs of a bucket whose n-gram lies in two different sets."""
    out_tokens, out_sets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    tokens, owners, many = [], [], []
    for known, high, low, sets, keys in zip(*(table.column(c).to_pylist() for c in ("known", "high", "low", "sets", "keys"))):
        grams = (np.frombuffer(high, np.uint16).astype(np.int64) << 32) | np.frombuffer(low, np.uint32)
        place = np.frombuffer(sets, np.uint16)
        own = np.append(np.frombuffer(keys, np.int64), 0)
        owner = own[np.where(place == _MANY, len(own) - 1, place)]
        if known:
            out_tokens.append(grams)
            out_sets.append(owner)
        else:
            tokens.append(grams)
            owners.append(owner)
            many.append(place == _MANY)
    if tokens:
        grams, owner, several = np.concatenate(tokens), np.concatenate(owners), np.concatenate(many)
        order = np.argsort(grams)
        grams, owner, several = grams[order], owner[order], several[order]
        begins = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
        differ = np.minimum.reduceat(owner, begins) != np.maximum.reduceat(owner, begins)
        differ |= np.logical_or.reduceat(several, begins)
        keep = np.repeat(differ, np.diff(np.r_[begins, len(grams)])) & ~several
        out_tokens.append(grams[keep])
        out_sets.append(owner[keep])
    return pa.table({"set_key": np.concatenate(out_sets), "token": np.concatenate(out_tokens)})


def linked_components(
    sizes: np.ndarray, sets: list[np.ndarray], similarity: float, probes: np.ndarray | None = None
) -> np.ndarray:
    """For every set the first set of its component, found by one walk of a prefix tree.

    ``sizes`` are the full set sizes (``sets`` may lack n-grams that no other set has). With
    ``probes`` (a mask), only links between a probe and a stored set are sought.
    """
    percent = round(100 * similarity)
    count = len(sets)
    lengths = np.array([len(s) for s in sets])
    tokens, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    frequency = np.bincount(ranks)
    order = np.argsort(np.argsort(-frequency, kind="stable"))  # common n-grams first: longer shared beginnings
    ranks = order[ranks]
    owner = np.repeat(np.arange(count), lengths)
    by_set = np.lexsort((ranks, owner))
    ends = np.cumsum(lengths)
    paths = [ranks[by_set[e - l : e]] for e, l in zip(ends, lengths)]
    probing = np.ones(count, dtype=bool) if probes is None else probes
    stored = np.ones(count, dtype=bool) if probes is None else ~probes
    by_token = np.lexsort((owner, ranks))
    by_token = by_token[probing[owner[by_token]]]
    holders, edges = owner[by_token], np.searchsorted(ranks[by_token], np.arange(len(tokens) + 1))

    root = np.arange(count)

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return int(x)

    sequence = sorted(np.flatnonzero(stored).tolist(), key=lambda s: paths[s].astype(">u4").tobytes())
    overlap = np.zeros(count, dtype=np.int64)  # of every probe with the path walked so far
    walked: np.ndarray = np.zeros(0, np.int64)
    for s in sequence:
        path, size = paths[s], int(sizes[s])
        common = min(len(walked), len(path))
        differs = np.flatnonzero(walked[:common] != path[:common])
        depth = int(differs[0]) if len(differs) else common
        for token in walked[depth:]:
            overlap[holders[edges[token] : edges[token + 1]]] -= 1
        need = np.maximum(-(-percent * (size + sizes) // (100 + percent)), 1)
        fits = probing & (100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size))
        fits[s] = False
        while depth < len(path):
            if depth % 8 == 0 and not np.any(fits & (overlap + len(path) - depth >= need)):
                break
            token = path[depth]
            overlap[holders[edges[token] : edges[token + 1]]] += 1
            depth += 1
        else:
            for other in np.flatnonzero(fits & (overlap >= need)).tolist():
                a, b = find(s), find(other)
                root[max(a, b)] = min(a, b)
        walked = path[:depth]
    return np.array([find(x) for x in range(count)])


def _unit_links(similarity: float):
    def join(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("set_key")
        keys = table.column("set_key").to_numpy()
        sizes = table.column("n_shingles").to_numpy()
        sets = [np.asarray(s.values) for s in table.column("tokens")]
        lower, upper = key[1].as_py(), key[2].as_py()
        probes = None if lower == upper else table.column("block").to_numpy() == lower
        centres = linked_components(sizes, sets, similarity, probes)
        linked = centres != np.arange(len(sets))
        return pa.table({"src": keys[linked], "dst": keys[centres[linked]]})

    return join


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, which ends its lineage."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _frequent_last(sets: DataFrame) -> DataFrame:
    """``sets`` with ``tokens`` in one order for all: those in few sets by value, then the others by how many hold them."""
    held = sets.select("set_key", F.explode("tokens").alias("token"))
    level = F.floor(F.log2(F.count("*"))).cast("int")
    frequent = held.groupBy("token").agg(level.alias("level")).where(F.col("level") >= FREQUENT_LEVEL)
    last = held.join(frequent, "token").groupBy("set_key").agg(F.sort_array(F.collect_list(F.struct("level", "token"))).alias("last"))
    late = F.transform("last", lambda t: t["token"])
    ordered = F.when(F.col("last").isNull(), F.col("tokens")).otherwise(F.concat(F.array_except("tokens", late), late))
    return sets.join(last, "set_key", "left").withColumn("tokens", ordered).drop("last")


def similar_sets(documents: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, group_key`` for every row of ``documents``.

    Words are runs of anything but white space, with A-Z as a-z; a text of fewer than ``n``
    words has its whole sequence as its one n-gram, and a NULL or empty text has none and
    links with nothing. ``text_key`` is the text's
    ``xxhash64``. ``component_id`` is the smallest ``doc_id`` reachable by links, the
    document's own included; ``group_key`` names the group and is NULL for a document
    without words. Repeated rows and repeated ids are separate rows of the same group if
    their texts link. A row with a NULL id takes part, and its group is named by the
    smallest other id, if there is one. Other columns are not read.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    profiles = _stored(
        texts.mapInArrow(_set_profiles(n), "doc_id long, text_key long, n_shingles long, set_key long"),
        "similar-profiles",
    )
    filled = profiles.where("n_shingles > 0")
    sets = filled.groupBy("set_key").agg(F.min("doc_id").alias("least_id"), F.max("n_shingles").alias("n_shingles"))

    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(volume // BYTES_PER_BUCKET) + 1
    packed = texts.select("text").mapInArrow(
        _postings(n, buckets), "bucket long, known boolean, high binary, low binary, sets binary, keys binary"
    )
    percent = round(100 * similarity)
    candidates = _stored(
        packed.groupBy("bucket")
        .applyInArrow(_shared, "set_key long, token long")
        .groupBy("set_key")
        .agg(F.sort_array(F.collect_set("token")).alias("tokens"))
        .join(sets.select("set_key", "n_shingles"), "set_key")
        .where(100 * F.size("tokens") >= percent * F.col("n_shingles")),
        "similar-candidates",
    )

    needed = F.expr(f"CAST((n_shingles * {percent} + 99) DIV 100 AS INT)")
    openings = _frequent_last(candidates).select(
        "set_key", F.explode(F.slice("tokens", F.lit(1), F.size("tokens") - needed + 1)).alias("token")
    )
    leaders = openings.groupBy("token").agg(F.min("set_key").alias("dst"), F.max("set_key").alias("last"))
    edges = (
        openings.join(leaders.where("dst < last"), "token").select(F.col("set_key").alias("src"), "dst").distinct()
    )
    families = _stored(connected_components(edges), "similar-families")

    related = candidates.join(families, F.col("set_key") == F.col("node")).drop("node")
    blocks = related.groupBy("component").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum(F.size("tokens").cast("long")) / BLOCK_NGRAMS)
        ).alias("blocks")
    )
    members = related.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")))
    units = members.select(
        "component", "set_key", "n_shingles", "tokens", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select(
        "component",
        F.least("block", "other").alias("lower"),
        F.greatest("block", "other").alias("upper"),
        "set_key",
        "n_shingles",
        "tokens",
        "block",
    )
    # dealt anew, as rows still lie together by family
    units = units.repartition("component", "lower", "upper")
    links = units.groupBy("component", "lower", "upper").applyInArrow(_unit_links(similarity), "src long, dst long")
    groups = connected_components(_stored(links, "similar-links"))

    named = sets.join(groups, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "least_id", F.coalesce("component", "set_key").alias("group_key")
    )
    smallest = named.groupBy("group_key").agg(F.min("least_id").alias("component_id"))
    labels = named.join(smallest, "group_key").select("set_key", "group_key", "component_id")
    return (
        filled.join(labels, "set_key")
        .unionByName(
            profiles.where("n_shingles = 0").withColumns(
                {"group_key": F.lit(None).cast("long"), "component_id": F.col("doc_id")}
            )
        )
        .select("doc_id", "text_key", "n_shingles", "component_id", "group_key")
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: ``doc_id, n_shingles, component_id``."""
    return similar_sets(read_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def one_per_group(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """``documents`` with one document of each near-duplicate group: the one with the smallest id.

    Of several rows with that id and the same text one stays. Documents without words stay
    as they are, and so do all columns. Only groups of two rows or more travel to the
    documents.
    """
    members = similar_sets(documents).where("group_key IS NOT NULL")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    groups = members.groupBy("group_key").agg(F.min(row).alias("kept"), F.count("*").alias("size")).where("size > 1")
    verdicts = (
        members.join(groups, "group_key")
        .groupBy("doc_id", "text_key")
        .agg(
            F.bool_or(F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key")))
            .alias("stays"),
            F.count("*").alias("rows"),
        )
    )
    same = F.col("rows.doc_id").eqNullSafe(F.col("verdicts.doc_id")) & (F.xxhash64("rows.text") == F.col("verdicts.text_key"))
    judged = documents.alias("rows").join(verdicts.alias("verdicts"), same, "left").select(F.struct("rows.*").alias("row"), "verdicts.*")
    single = judged.where("stays IS NULL OR (stays AND rows = 1)")
    repeated = judged.where("stays AND rows > 1").dropDuplicates(["doc_id", "text_key"])
    return single.unionByName(repeated).select("row.*")
