"""Secrets in text: rules find candidates, and a character network judges what the rules leave open.

Three rules mark secrets by their form: assignments to a telling name, access keys and long
hexadecimal numbers. Any other long token that holds a digit is a candidate too. A small
convolutional network reads each candidate with its surroundings, character by character,
and adds those it takes for secrets. It learns from every labelled finding: parts of them are
learned from side by side, and the weights are averaged after each round. Its scores are
calibrated on all findings held back from training, and the threshold lies between the strictest
that still finds the required share of the secrets among these and the other findings below it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corbel.session import fresh_path
from corbel.sources.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A long token; only those with a digit are candidates.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]{0,200}[0-9])[A-Za-z0-9+/_=-]{12,}")
KINDS = ("assign", "access", "hex", "learned")

#: Characters of context before, within and after the start of a candidate that the network reads.
BEFORE, WITHIN = 24, 40
#: Findings of a label that one task learns from at most on average, and at least: rare ones are given to several tasks.
PART_FINDINGS, LEAST_FINDINGS = 20_000, 500
#: Rounds of learning, and batches in each at least; every round reads all findings.
ROUNDS, PASSES = 5, 60
#: Findings of each label in a batch.
BATCH = 64
FILTERS, WIDTH, CODES = 16, 5, 128
#: Share of held-back secrets that the threshold must find.
RECALL = 0.98


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of everything the rules find, by start and then by kind in order."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def open_candidates(text: str, found: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Long tokens with a digit that no rule has marked."""
    tokens = [(m.start(), m.end()) for m in TOKEN.finditer(text)]
    return [(a, b) for a, b in tokens if not any(a < end and start < b for start, end, _ in found)]


def surroundings(text: str, start: int) -> bytes:
    """The characters around the start of a candidate, one byte each, padded to the same length."""
    before = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0")
    return (before + text[start : start + WITHIN].ljust(WITHIN, "\0")).encode("ascii", "replace")


@dataclass
class Scanner:
    """Weights of the network, the calibration of its scores and the threshold on them."""

    weights: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def raw_scores(self, windows: np.ndarray) -> np.ndarray:
        return _forward(self.weights, windows)[0]

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window surrounds a secret."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw_scores(windows) + self.shift, -50, 50)))


def _forward(w: dict[str, np.ndarray], windows: np.ndarray) -> tuple:
    """Score of each window, and what the backward pass needs: convolution, then the maximum by part, then a sum."""
    steps = windows.shape[1] - WIDTH + 1
    signal = sum(w["filters"][k][windows[:, k : k + steps]] for k in range(WIDTH)) + w["bias"]
    parts = (signal[:, :BEFORE], signal[:, BEFORE:])
    peaks = [p.argmax(axis=1) for p in parts]
    pooled = np.concatenate([np.take_along_axis(p, k[:, None], 1)[:, 0] for p, k in zip(parts, peaks)], axis=1)
    active = np.maximum(pooled, 0)
    return active @ w["out"] + w["out_bias"][0], active, peaks


def _calibrate(raw: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from raw scores to probabilities, by Newton's method."""
    features = np.c_[raw, np.ones(len(raw))]
    values = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ values, -50, 50)))
        curve = features.T @ (features * (counts * p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        values = values - np.linalg.solve(curve, features.T @ (counts * (p - labels)) + 1e-3 * (values - [1.0, 0.0]))
    return float(values[0]), float(values[1])


def _first_weights(random: np.random.Generator) -> dict[str, np.ndarray]:
    return {
        "filters": random.standard_normal((WIDTH, CODES, FILTERS)) * 0.1,
        "bias": np.zeros(FILTERS),
        "out": random.standard_normal(2 * FILTERS) * 0.3,
        "out_bias": np.zeros(1),
    }


def _learned(
    weights: dict[str, np.ndarray], windows: np.ndarray, labels: np.ndarray, passes: int, random: np.random.Generator
) -> dict[str, np.ndarray]:
    """The weights after ``passes`` batches, or more if it takes more to read every finding."""
    weights = {k: v.copy() for k, v in weights.items()}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    groups = [random.permutation(np.flatnonzero(labels == value)) for value in (0, 1)]
    passes = max(passes, *(-(-len(g) // BATCH) for g in groups))
    batches = np.concatenate([np.resize(g, (passes, BATCH)) for g in groups], axis=1)
    for step, rows in enumerate(batches, 1):
        raw, active, peaks = _forward(weights, windows[rows])
        error = (1 / (1 + np.exp(-np.clip(raw, -50, 50))) - labels[rows]) / len(rows)
        slopes = {"out": active.T @ error, "out_bias": np.array([error.sum()]), "filters": np.zeros_like(weights["filters"])}
        back = error[:, None] * weights["out"] * (active > 0)
        slopes["bias"] = back[:, :FILTERS].sum(axis=0) + back[:, FILTERS:].sum(axis=0)
        for part, peak in enumerate(peaks):
            at, given = peak + part * BEFORE, back[:, part * FILTERS : (part + 1) * FILTERS]
            for k in range(WIDTH):
                codes = np.take_along_axis(windows[rows], at + k, axis=1)
                np.add.at(slopes["filters"][k], (codes, np.arange(FILTERS)), given)
        for name, slope in slopes.items():
            mean, spread = moments[name]
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope * slope - spread)
            weights[name] -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights


def _judged(weights: dict[str, np.ndarray], raw: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> Scanner:
    """A scanner calibrated on findings with these raw scores and labels, each found ``counts`` times."""
    scanner = Scanner(weights, *_calibrate(raw, labels, counts))
    order = np.argsort(raw)
    raw, secret, counts = raw[order], labels[order] == 1, counts[order]
    upto = np.cumsum(counts[secret])
    strictest = raw[secret][np.searchsorted(upto, int((1 - RECALL) * upto[-1]), side="right")]
    below = raw[~secret & (raw < strictest)]
    middle = (strictest + below.max()) / 2 if len(below) else strictest
    scanner.threshold = float(1 / (1 + np.exp(-np.clip(scanner.slope * middle + scanner.shift, -50, 50))))
    return scanner


def _codes(windows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), BEFORE + WITHIN) & (CODES - 1)


def train(findings: list[tuple[bytes, int]], passes: int = 300, seed: int = 0) -> Scanner | None:
    """A scanner fitted to ``(surroundings, label)`` pairs in memory; None without both labels."""
    findings = sorted(set(findings))
    labels = np.array([label for _, label in findings], dtype=np.float64)
    if len(set(labels)) < 2:
        return None
    windows = _codes([w for w, _ in findings])
    random = np.random.default_rng(seed)
    held = random.random(len(labels)) < 0.25
    for value in (0, 1):  # both parts need both labels
        own = np.flatnonzero(labels == value)
        held[own[0]], held[own[-1]] = False, True
    weights = _learned(_first_weights(random), windows[~held], labels[~held], passes, random)
    return _judged(weights, _forward(weights, windows[held])[0], labels[held], np.ones(held.sum()))


def _rule_findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Findings labelled by the rules: what they mark is a secret, other candidates are not."""
    for batch in batches:
        windows, labels = [], []
        for text in batch.column(0).to_pylist():
            found = rule_spans(text or "")
            for start in {value_start(text, span) for span in found}:
                windows.append(surroundings(text, start))
                labels.append(1)
            for start, _ in open_candidates(text or "", found):
                windows.append(surroundings(text, start))
                labels.append(0)
        yield pa.record_batch({"window": pa.array(windows, pa.binary()), "label": pa.array(labels, pa.int32())})


def value_start(text: str, span: tuple[int, int, str]) -> int:
    """Where the secret itself begins: after the name, for an assignment."""
    start, end, kind = span
    return ASSIGN.match(text, start, end).start(2) if kind == "assign" else start


def rule_findings(documents: DataFrame) -> DataFrame:
    """Distinct ``window, label`` findings in all documents, labelled by the rules."""
    return documents.select("text").mapInArrow(_rule_findings, "window binary, label int").distinct()


def _learn_part(weights: dict[str, np.ndarray], seed: int):
    """Learn from one part of the findings; weights are given in billionths, whose sums don't depend on their order."""

    def learn(part: pa.Table) -> pa.Table:
        part = part.sort_by([("window", "ascending"), ("label", "ascending")])
        labels = part.column("label").to_numpy().astype(np.float64)
        learned = _learned(weights, _codes(part.column("window").to_pylist()), labels, PASSES, np.random.default_rng(seed))
        values = np.concatenate([learned[name].ravel() for name in weights])
        return pa.table({"place": np.arange(len(values), dtype=np.int32), "value": np.round(values * 1e9).astype(np.int64)})

    return learn


def _score_steps(weights: dict[str, np.ndarray]):
    """Label and raw score of each finding, in steps of 1/256."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = _forward(weights, _codes(batch.column(0).to_pylist()))[0]
            yield pa.record_batch({"label": batch.column(1), "step": np.floor(np.clip(raw, -64, 64) * 256).astype(np.int32)})

    return score


def fit(findings: DataFrame) -> Scanner | None:
    """A scanner trained on all ``findings`` (``window, label``); None without both labels.

    A quarter of them, by hash, is held back to calibrate the scores and to find the threshold.
    """
    spark, path = findings.sparkSession, fresh_path(findings.sparkSession, "findings")
    findings.select("window", F.col("label").cast("int").alias("label")).distinct().write.parquet(path)
    findings = spark.read.parquet(path)
    is_held = F.pmod(F.xxhash64("window", F.lit("held")), F.lit(4)) == 0
    totals = {(r.held, r.label): r["count"] for r in findings.groupBy(is_held.alias("held"), "label").count().collect()}
    if {label for _, label in totals} != {0, 1}:
        return None
    if len(totals) == 4:
        own, held = findings.where(~is_held), findings.where(is_held)
        sizes = [totals[False, label] for label in (0, 1)]
    else:  # too few of a label to hold any back
        own = held = findings
        sizes = [sum(n for (_, of), n in totals.items() if of == label) for label in (0, 1)]
    parts = -(-max(sizes) // PART_FINDINGS)
    copies = [min(parts, -(-parts * LEAST_FINDINGS // size)) for size in sizes]
    further = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0]) - 1))
    part = F.pmod(F.pmod(F.xxhash64("window"), F.lit(parts)) + F.col("copy"), F.lit(parts))
    dealt = own.select("*", further.alias("copy")).withColumn("part", part)
    weights = _first_weights(np.random.default_rng(0))
    for seed in range(ROUNDS):
        learned = dealt.groupBy("part").applyInArrow(_learn_part(weights, seed), "place int, value long")
        rows = learned.groupBy("place").agg(F.sum("value").alias("total"), F.count("*").alias("parts")).toArrow().sort_by("place")
        values = rows.column("total").to_numpy() / rows.column("parts").to_numpy() / 1e9
        bounds = np.cumsum([v.size for v in weights.values()])[:-1]
        weights = {k: part.reshape(v.shape) for (k, v), part in zip(weights.items(), np.split(values, bounds))}
    steps = held.select("window", "label").mapInArrow(_score_steps(weights), "label int, step int")
    scores = steps.groupBy("step", "label").count().toArrow().sort_by([("step", "ascending"), ("label", "ascending")])
    raw, labels, counts = (scores.column(name).to_numpy().astype(np.float64) for name in ("step", "label", "count"))
    return _judged(weights, raw / 256, labels, counts)


def _scan(scanner: Scanner | None):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                text = text or ""
                spans = rule_spans(text)
                extra = open_candidates(text, spans) if scanner else []
                if extra:
                    windows = np.frombuffer(b"".join(surroundings(text, a) for a, _ in extra), np.uint8)
                    scores = scanner.scores(windows.reshape(len(extra), -1) & (CODES - 1))
                    spans += [(a, b, "learned") for (a, b), s in zip(extra, scores) if s >= scanner.threshold]
                    spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                out.append([{"kind": k, "start": a, "end": b} for a, b, k in spans])
            kept = {name: batch.column(i) for i, name in enumerate(batch.schema.names[:-1])}
            yield pa.record_batch(kept | {"secrets": pa.array(out, _SPANS)})

    return scan


_SPANS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))


def find_secrets(rows: DataFrame, text: str, scanner: Scanner | None) -> DataFrame:
    """``rows`` with ``secrets``: ``kind, start, end`` (code points, end exclusive) of every secret in ``text``.

    What the rules find is always there; the network only adds. A NULL or empty text has
    none. Without a scanner the rules work alone. A column already named ``secrets`` is replaced.
    """
    kept = [c for c in rows.columns if c != "secrets"]
    source = rows.select(*kept, F.col(text).alias("_scanned_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.drop("_scanned_text").schema)
    return source.mapInArrow(_scan(scanner), f"{fields}, secrets array<struct<kind:string,start:bigint,end:bigint>>")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: ``doc_id``, counts by rule, ``base_sha256`` and all ``spans``.

    Spans are written ``kind:start:end`` and joined by commas; the digest covers the rules' own.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(documents, "text", fit(rule_findings(documents)))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
