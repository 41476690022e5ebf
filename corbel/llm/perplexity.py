"""Text quality as perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over the bytes of text, so it needs no
word list and serves every language. An n-gram of ``ORDER`` bytes is one whole number: its
context and its shorter form are a shift and a mask away. All counts stay in Spark tables that
are spread by n-gram and grow with the corpus; nothing of the model is broadcast or collected
but three discounts for each order.

Scoring joins texts to those counts in blocks of ``BLOCK_BYTES``. Each block asks once for every
distinct n-gram it holds, the answers are joined from the count tables, and block and answers meet
in one task, which sums them for each text. A block bounds what such a task holds, and a frequent
n-gram is asked for once per block rather than once per use.

A document is kept if its perplexity is within the range of trusted documents of its language that the
model has not seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corbel.llm.text_hashing import SLAB_BYTES
from corbel.session import fresh_path
from corbel.sources.tables import read_table

ORDER = 5
BLOCK_BYTES = 5 << 23
#: One in so many trusted texts is kept from the model, to set the thresholds with.
HELD_OUT = 5
#: Share of a language's trusted documents within the threshold, and the room beyond it.
QUANTILE, MARGIN = 0.99, 1.05
#: Words of 64 bits in the filter that picks out rows with trusted ids before they are joined.
FILTER_WORDS = 1 << 19

#: Stands before and after every text, so that its first bytes have a context too.
GAP = b"\n" * (ORDER - 1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, list[int], bytes]]:
    """Number, rows, text lengths and joined texts of each block. The last column is the text (NULL: empty).

    The number depends on the block's place and content: reading the same rows again gives the same one.
    """
    place = TaskContext.get().partitionId() << 32 if TaskContext.get() else 0
    for batch in batches:
        texts = [t or b"" for t in batch.column(batch.num_columns - 1).cast(pa.binary()).to_pylist()]
        total = sum(len(t) + len(GAP) for t in texts)
        share = total / max(1, -(-total // BLOCK_BYTES))  # blocks of a batch are about equal
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text) + len(GAP)
            if end == len(texts) or size >= share:
                own = texts[start:end]
                joined = GAP + b"".join(t + GAP for t in own)
                number = xxhash.xxh64_intdigest(joined, seed=place) - (1 << 63)
                yield number, batch.slice(start, end - start), [len(t) for t in own], joined
                start, size, place = end, 0, place + 1


def _slabs(joined: bytes) -> Iterator[np.ndarray]:
    """The n-grams that end at each byte of ``joined`` from the ``ORDER``-th on, a slab at a time."""
    data = np.frombuffer(joined, dtype=np.uint8)
    for at in range(0, len(data) - ORDER + 1, SLAB_BYTES):
        part = data[at : at + SLAB_BYTES + ORDER - 1].astype(np.int64)
        size = len(part) - ORDER + 1
        ngrams = part[:size].copy()
        for k in range(1, ORDER):
            ngrams <<= 8
            ngrams |= part[k : k + size]
        yield ngrams


def _distinct(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = [np.unique(s, return_counts=True) for s in _slabs(joined)] or [(np.zeros(0, np.int64),) * 2]
    ngrams, where = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return ngrams, np.bincount(where, np.concatenate([f[1] for f in found]), len(ngrams)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, _, joined in _blocks(batches):
        ngrams, n = _distinct(joined)
        yield pa.record_batch({"ngram": ngrams, "n": n})


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, _, _, joined in _blocks(batches):
        ngrams, _ = _distinct(joined)
        yield pa.record_batch({"block": np.full(len(ngrams), block), "ngram": ngrams})


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, rows, lengths, joined in _blocks(batches):
        kept = {
            name: pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), pa.concat_arrays([rows.column(i)]))
            for i, name in enumerate(rows.schema.names[:-1])
        }
        packed = zstandard.compress(joined, 3)
        yield pa.record_batch({"block": pa.array([block]), "lengths": [lengths], "joined": pa.array([packed], pa.binary())} | kept)


def _sum_up(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Perplexity of every text of a block, from the logarithms that its n-grams got as answers."""
    if not blocks.num_rows or not answers.num_rows:
        raise ValueError("a second read of the documents gave other rows; write them to a table before scoring them")
    ngrams = answers.column("ngram").to_numpy()
    order = np.argsort(ngrams)
    ngrams, logs = ngrams[order], answers.column("log_p").to_numpy()[order].astype(np.float64)
    names = [n for n in blocks.column_names if n not in ("block", "lengths", "joined")]
    joined = zstandard.decompress(blocks.column("joined")[0].as_py())
    lengths = np.array(blocks.column("lengths")[0].as_py(), dtype=np.int64)
    ends = np.cumsum(lengths + len(GAP)) - len(GAP)  # counted from the first n-gram
    sums, at = np.zeros(len(lengths)), 0
    for slab in _slabs(joined):
        running = np.r_[0.0, np.cumsum(logs[np.searchsorted(ngrams, slab)])]
        own = slice(np.searchsorted(ends, at, side="right"), np.searchsorted(ends - lengths, at + len(slab)))
        first, last = np.clip(ends[own] - lengths[own] - at, 0, None), np.clip(ends[own] - at, None, len(slab))
        sums[own] += running[last] - running[np.minimum(first, last)]
        at += len(slab)
    values = pa.array(np.exp(-sums / np.maximum(lengths, 1)), mask=lengths == 0)
    return pa.table({n: blocks.column(n).combine_chunks().flatten() for n in names} | {"perplexity": values})


def _written(rows: DataFrame, label: str) -> DataFrame:
    path = fresh_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _shorter(ngram: Column, order: int) -> Column:
    """The n-gram of ``order`` bytes without its first one."""
    return ngram.bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of one, two, and three or more."""
    n1, n2, n3, n4 = (max(n, 1) for n in counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first())
    share = n1 / (n1 + 2 * n2)
    steps = (1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3)
    return [min(max(step, 0.1), 0.9 * k) for k, step in enumerate(steps, 1)]


def _discount(n: Column, discounts: list[float]) -> Column:
    one, two, more = discounts
    return F.when(n == 0, 0.0).when(n == 1, one).when(n == 2, two).otherwise(more)


def fit(trusted: DataFrame) -> list[DataFrame]:
    """The model from all texts of ``trusted``: for each order from 1 up, one row per context.

    A row holds what follows the context (``follows``, at most 256 bytes with their discounted
    share) and the share ``rest`` that is left to the shorter context. Orders below the highest count in how many
    contexts an n-gram was seen rather than how often.
    """
    counts = trusted.select("text").mapInArrow(_count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    model = []
    for order in range(ORDER, 0, -1):
        counts = _written(counts, f"ngrams-{order}")
        off = _discount(F.col("n"), _discounts(counts))
        follows = F.map_from_entries(F.collect_list(F.struct(F.col("ngram").bitwiseAND(F.lit(255)), F.col("n") - off)))
        model.append(
            counts.groupBy(F.shiftright("ngram", 8).alias("context"))
            .agg(F.sum("n").alias("total"), F.sum(off).alias("off"), follows.alias("follows"))
            .select("context", "total", "follows", (F.col("off") / F.col("total")).alias("rest"))
        )
        counts = counts.groupBy(_shorter(F.col("ngram"), order).alias("ngram")).agg(F.count("*").alias("n"))
    return model[::-1]


def probabilities(wanted: DataFrame, model: list[DataFrame]) -> DataFrame:
    """``ngram, p`` for each of the distinct ``ngram`` of ``wanted``, seen in training or not."""
    order = len(model)
    if order == 0:
        return wanted.select("ngram", F.lit(1 / 256).alias("p"))
    keyed = wanted.select("ngram", F.shiftright("ngram", 8).alias("context"), _shorter(F.col("ngram"), order).alias("shorter"))
    lower = probabilities(keyed.select(F.col("shorter").alias("ngram")).distinct(), model[:-1])
    seen = F.coalesce(F.try_element_at("follows", F.col("ngram").bitwiseAND(F.lit(255))) / F.col("total"), F.lit(0.0))
    return (
        keyed.join(model[-1], "context", "left")
        .select("ngram", "shorter", seen.alias("seen"), F.coalesce("rest", F.lit(1.0)).alias("rest"))
        .join(lower.select(F.col("ngram").alias("shorter"), "p"), "shorter")
        .select("ngram", (F.col("seen") + F.col("rest") * F.col("p")).alias("p"))
    )


def score(rows: DataFrame, text: str, model: list[DataFrame]) -> DataFrame:
    """``rows`` without ``text``, with the ``perplexity`` per byte of every whole text (NULL for a NULL or empty one).

    ``rows`` is read twice and must give the same rows in the same order each time, as a table does.
    """
    kept = [f for f in rows.schema if f.name not in (text, "perplexity")]
    source = rows.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text).alias("_scored_text"))
    fields: Callable[[str], str] = lambda form: "".join(f", `{f.name}` " + form.format(f.dataType.simpleString()) for f in kept)
    asked = _written(source.mapInArrow(_ask, "block long, ngram long"), "asked-ngrams")
    answers = asked.join(probabilities(asked.select("ngram").distinct(), model), "ngram").select(
        "block", "ngram", F.log("p").cast("float").alias("log_p")
    )
    blocks = source.mapInArrow(_pack, "block long, lengths array<long>, joined binary" + fields("array<{}>"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_sum_up, (fields("{}") + ", perplexity double")[2:])


def _in_filter(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with ``_hit``: false only if ``doc_id`` isn't in ``ids``. At most ``FILTER_WORDS`` rows are broadcast."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * FILTER_WORDS))
    bit = F.expr("shiftleft(1L, CAST(_place % 64 AS INT))")
    word = F.floor(F.col("_place") / 64)
    words = ids.select(place.alias("_place")).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    hit = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    placed = rows.withColumn("_place", place).withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    return placed.select(*[F.col(f"`{c}`") for c in rows.columns], hit.alias("_hit"))


def with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose ``doc_id`` is in ``ids``, without sending most of them through a shuffle.

    A first filter holds ``ids``; a second one holds the other ids that the first lets through, which ids alone
    tell. A row in the first and not in the second is in ``ids`` for certain, and only rows in both are joined.
    Filters have a fixed size: the more ids there are, the more rows are joined.
    """
    through = _in_filter(rows.select("doc_id"), ids).where("_hit").select("doc_id")
    wrong = through.join(ids, "doc_id", "left_anti").distinct()
    likely = _in_filter(_in_filter(rows, ids).where("_hit").drop("_hit"), wrong)
    certain, doubtful = likely.where("NOT _hit").drop("_hit"), likely.where("_hit").drop("_hit")
    return certain.unionByName(doubtful.join(ids, "doc_id", "left_semi").select(*certain.columns))


def judge(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, keep`` for every row of ``documents``.

    ``trusted_ids`` holds the ``doc_id`` of trusted documents. The model learns from all of their texts but
    one in ``HELD_OUT``. The threshold of a language is ``MARGIN`` times the ``QUANTILE`` of the perplexity of its
    trusted documents that the model has not seen, or of all trusted ones if it has seen them all. Documents without
    text are not kept; those of a language without trusted documents have no threshold
    and stay. Documents without a language form one group. Repeated rows are judged alike.
    """
    ids = trusted_ids.select(F.col("doc_id").cast(documents.schema["doc_id"].dataType)).where("doc_id IS NOT NULL").distinct()
    unseen = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0  # equal texts fall on the same side
    model = fit(with_ids(documents.select("doc_id", "text").where(~unseen), ids))
    rows = documents.select("doc_id", "lang", unseen.alias("unseen"), "text")
    scored = _written(score(rows, "text", model), "perplexity")
    quantile = lambda values: F.percentile_approx(values, QUANTILE, 10_000)
    limits = (
        scored.join(ids, "doc_id", "left_semi")
        .groupBy(F.col("lang").alias("_lang"))
        .agg((F.coalesce(quantile(F.when(F.col("unseen"), F.col("perplexity"))), quantile(F.col("perplexity"))) * MARGIN).alias("threshold"))
    )
    return scored.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "doc_id",
        "lang",
        "perplexity",
        "threshold",
        (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))).alias("keep"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict on every document, with those labelled good as trusted text: :func:`judge`."""
    return judge(read_table(spark, root, "documents"), read_table(spark, root, "labels").where("quality = 1"))
