"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in stretches, forwards and backwards, and gives every
position a probability for each language; a document's probabilities are the mean over its
positions. It is trained in numpy by backpropagation through time on a bounded sample of
labelled documents, and applied to whole texts inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corbel.llm.text_columns import slabs
from corbel.llm.text_hashing import utf8
from corbel.sources.tables import read_table

#: Labelled documents of each language that the network learns from, and characters of each.
SAMPLE_DOCUMENTS = 400
#: So many times that number are drawn at first, for the sample to be the lowest hashes among them.
DRAWN = 4
SAMPLE_CHARACTERS = 1000
#: Bytes that the network reads in one go.
STRETCH = 64
#: Width of the recurrent state in each direction.
UNITS = 8
#: Stretches read side by side.
SIDE_BY_SIDE = 2048
#: The code for texts without a letter.
UNDETERMINED = "und"


@dataclass
class Network:
    """Weights by name: for each direction ``i`` (byte to gates), ``u`` (state to gates), and the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def _steps(size: int, backwards: bool) -> range:
    return range(size - 1, -1, -1) if backwards else range(size)


def _slope(gate: np.ndarray) -> np.ndarray:
    return (gate > 0) & (gate < 1)


def _read(stretches: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, backwards: bool, trace: list | None) -> np.ndarray:
    """States of one direction after every byte, as ``(position, unit, stretch)``.

    Gates and candidate states are piecewise linear, cut off at 0 or -1 and at 1, which costs a
    fraction of exponentials.
    """
    count, size = stretches.shape
    units = recurrent.shape[1]
    columns = np.ascontiguousarray(stretches.T)
    states = np.empty((size, units, count), dtype=np.float32)
    state = np.zeros((units, count), dtype=np.float32)
    for t in _steps(size, backwards):
        given = np.take(inputs, columns[t], axis=1, mode="clip")
        held = recurrent @ state
        gates = given[: 2 * units]
        gates += held[: 2 * units]
        np.clip(gates, 0, 1, out=gates)
        keep, reset = gates[:units], gates[units:]
        fresh = reset * held[2 * units :]
        fresh += given[2 * units :]
        np.clip(fresh, -1, 1, out=fresh)
        if trace is not None:
            trace.append((t, state, keep, reset, fresh, held[2 * units :]))
        np.subtract(state, fresh, out=states[t])
        states[t] *= keep
        states[t] += fresh
        state = states[t]
    return states


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Shares over the languages, in place; they lie on the second axis of three."""
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def position_probabilities(network: Network, stretches: np.ndarray) -> np.ndarray:
    """Probability of each language at every byte, as ``(position, language, stretch)``."""
    w = network.weights
    forward = _read(stretches, w["i0"], w["u0"], False, None)
    backward = _read(stretches, w["i1"], w["u1"], True, None)
    units = forward.shape[1]
    scores = w["out"][:, :units] @ forward
    scores += w["out"][:, units:] @ backward
    scores += w["bias"][:, None]
    return _softmax(scores)


def gradients(network: Network, stretches: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over all positions and its gradient, by backpropagation through time."""
    w, out = network.weights, {}
    traces: tuple[list, list] = ([], [])
    states = [_read(stretches, w[f"i{d}"], w[f"u{d}"], d == 1, traces[d]) for d in (0, 1)]
    both = np.concatenate(states, axis=1)
    error = _softmax(w["out"] @ both + w["bias"][:, None])
    size, units, count = states[0].shape
    loss = -float(np.mean(np.log(error[:, labels, np.arange(count)] + 1e-9)))
    error[:, labels, np.arange(count)] -= 1
    error /= size * count
    out["out"] = np.tensordot(error, both, axes=([0, 2], [0, 2]))
    out["bias"] = error.sum(axis=(0, 2))
    arriving = w["out"].T @ error
    columns = np.ascontiguousarray(stretches.T)
    places = (columns.ravel() + 256 * np.arange(3 * units)[:, None]).ravel()
    for d in (0, 1):
        recurrent = w[f"u{d}"]
        d_inputs = np.empty((3 * units, size, count), dtype=np.float32)
        d_recurrent = np.zeros_like(recurrent)
        later = np.zeros((units, count), dtype=np.float32)
        for t, state, keep, reset, fresh, held in reversed(traces[d]):
            total = later + arriving[t, d * units : (d + 1) * units]
            d_fresh = total * (1 - keep) * (np.abs(fresh) < 1)
            gates = np.concatenate(
                [total * (state - fresh) * _slope(keep), d_fresh * held * _slope(reset), d_fresh * reset]
            )
            d_recurrent += gates @ state.T
            later = total * keep + recurrent.T @ gates
            gates[2 * units :] = d_fresh
            d_inputs[:, t] = gates
        out[f"u{d}"] = d_recurrent
        out[f"i{d}"] = np.bincount(places, d_inputs.ravel(), minlength=3 * units * 256).reshape(-1, 256).astype(np.float32)
    return loss, out


def train(samples: list[tuple[str, str]], passes: int = 400, batch: int = 128, seed: int = 0) -> Network:
    """Fit a network to ``(language, text)`` samples with Adam; every language is drawn equally often."""
    languages = sorted({language for language, _ in samples})
    random = np.random.default_rng(seed)
    texts = []
    for language in languages:
        data = b"\n".join(text.encode() for own, text in samples if own == language)
        texts.append(np.frombuffer(data + b" " * STRETCH, dtype=np.uint8))
    normal = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
    weights = {"out": normal(len(languages), 2 * UNITS), "bias": np.zeros(len(languages), np.float32)}
    for d in (0, 1):
        weights |= {f"i{d}": normal(3 * UNITS, 256), f"u{d}": normal(3 * UNITS, UNITS)}
        weights[f"i{d}"][: 2 * UNITS] += 0.5
    network = Network(languages, weights)
    if len(languages) < 2:
        return network
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    for step in range(1, passes + 1):
        labels = random.integers(0, len(languages), batch)
        stretches = np.stack([texts[k][(at := random.integers(0, len(texts[k]) - STRETCH + 1)) : at + STRETCH] for k in labels])
        _, slopes = gradients(network, stretches, labels)
        rate = 0.02 * (1 - 0.9 * step / passes)
        for name, slope in slopes.items():
            mean, spread = moments[name]
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope * slope - spread)
            weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return network


def text_probabilities(network: Network, texts: pa.Array) -> np.ndarray:
    """Mean probability of each language over all bytes of each text (zeros for an empty text)."""
    data, bounds = utf8(texts)
    lengths = np.diff(bounds)
    number = -(-lengths // STRETCH)
    owner = np.repeat(np.arange(len(lengths)), number)
    start = bounds[owner] + STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number))
    size = np.minimum(bounds[owner + 1] - start, STRETCH)
    padded = np.r_[data, np.zeros(STRETCH, np.uint8)]
    sums = np.zeros((len(lengths), len(network.languages)))
    for at in range(0, len(owner), SIDE_BY_SIDE):
        part = slice(at, at + SIDE_BY_SIDE)
        inside = np.arange(STRETCH) < size[part, None]
        stretches = np.where(inside, padded[start[part, None] + np.arange(STRETCH)], 32)
        chances = position_probabilities(network, stretches)
        np.add.at(sums, owner[part], np.einsum("tcb,bt->bc", chances, inside.astype(np.float32)))
    return sums / np.maximum(lengths, 1)[:, None]


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit(documents: DataFrame, seed: int = 0) -> Network | None:
    """A network trained on a sample of the documents with a text and a ``lang`` that are not held out.

    The sample has ``SAMPLE_DOCUMENTS`` of each language, by a hash of the row, and of each one
    stretch of ``SAMPLE_CHARACTERS``. None if there is no such document. Documents are counted by
    language first, so that only a few times the sample is ranked, however many there are.
    """
    order = F.xxhash64("text", "doc_id", F.lit(seed))
    spare = F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1
    labelled = documents.where(~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", F.substring("text", F.pmod(order, spare).cast("int") + 1, F.lit(SAMPLE_CHARACTERS)).alias("text"), order.alias("at")
    )
    totals = labelled.groupBy("lang").agg(F.count("*").alias("total"))  # a row for each output of the network
    rows = (
        labelled.join(F.broadcast(totals), "lang")
        .where(F.pmod("at", F.col("total")) < DRAWN * SAMPLE_DOCUMENTS)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("at", "text")))
        .where(F.col("rank") <= SAMPLE_DOCUMENTS)
        .select("lang", "text")
        .collect()
    )
    return train(sorted((r.lang, r.text) for r in rows), seed=seed) if rows else None


def _predict(network: Network | None, at: int):
    """Read column ``at``, a few megabytes at a time, and put the result in place of the last column."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, at):
            lettered = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool)
            names = np.full(len(lettered), UNDETERMINED, dtype=object)
            scores = np.zeros(len(lettered))
            if network is not None and lettered.any():
                chances = text_probabilities(network, batch.column(at).filter(pa.array(lettered)))
                names[lettered] = np.array(network.languages, dtype=object)[chances.argmax(axis=1)]
                scores[lettered] = np.clip(chances.max(axis=1), 0, 1)
            kept = {name: batch.column(i) for i, name in enumerate(batch.schema.names[:-1])}
            yield pa.record_batch(kept | {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)})

    return predict


def identify(documents: DataFrame, network: Network | None) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` alone.

    A NULL text, one without a letter, and every text when there is no network are
    ``und`` with score 0. Columns already named so are replaced.
    """
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    source = documents.select(*kept, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_lettered"))
    schema = source.drop("_lettered").schema.add("lang_pred", "string").add("score", "double")
    return source.mapInArrow(_predict(network, kept.index("text")), schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score``."""
    documents = read_table(spark, root, "documents")
    rows = documents.select("doc_id", held_out().alias("held_out"), "text")
    return identify(rows, fit(documents)).drop("text")


def in_known_languages(spark: SparkSession, documents: DataFrame, root: str, least_score: float = 0.3) -> DataFrame:
    """``documents`` without those whose language cannot be told: no letters, or a score below ``least_score``."""
    columns = documents.columns
    judged = identify(documents, fit(documents))
    return judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)).select(columns)
