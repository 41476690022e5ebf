"""How the filters of a cleaning pipeline interact, over every order in which they could run.

A filter removes the documents that fail its condition. What it removes depends on the filters
before it, but only on their set: the sets form a lattice, in which every order of the filters is a
path from the empty set to the full one. Documents are counted once, by the set of conditions they
fail; each edge of the lattice (a set that has run, and the next filter) then says how many
documents that filter removes there. Path counts from both ends tell how many orders use an edge,
which weights it for the filter's Shapley value; the steps of any one order are read from the
same edges. Nothing is filtered twice, however many orders there are.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corbel.sources.tables import read_table

COUNTS = ("documents", "good", "toxic")
WORD = r"[^\x20\x09-\x0D]+"


def path_counts(n: int) -> tuple[list[int], list[int]]:
    """For every set of ``n`` filters (as bits), how many orders reach it and how many lead on from it to the full set."""
    full = (1 << n) - 1
    reaching, leaving = [0] * (full + 1), [0] * (full + 1)
    reaching[0] = leaving[full] = 1
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ (1 << i)] for i in range(n) if state >> i & 1)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | (1 << i)] for i in range(n) if not state >> i & 1)
    return reaching, leaving


def failure_bits(conditions: list[Column]) -> Column:
    """The conditions that a row fails, as bits: the first one is bit 0."""
    bits = [F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(conditions)]
    return sum(bits[1:], bits[0]).cast("int")


def audit(failures: DataFrame, filters: str) -> DataFrame:
    """Counts for every part, order of the filters and step, from documents counted by what they fail.

    ``failures`` has ``part, failed`` (bits as in :func:`failure_bits`) and the counts ``documents, good,
    toxic``; ``filters`` names the filters by one letter each. Returns one row per part, ``filter_order``
    and ``step`` (from 1): ``kept`` after the step, ``removed`` at it, ``redundant`` (fail the filter but
    were gone before), ``unique_fails`` (fail it alone), ``good_lost``, ``toxic_lost``, and ``shapley``, what
    the filter removes summed over all orders. An empty table has no parts and gives no rows.
    """
    spark = failures.sparkSession
    n = len(filters)
    reaching, leaving = path_counts(n)
    edges = [(state, i) for state in range(1 << n) for i in range(n) if not state >> i & 1]
    meets = [
        (failed, state, i, int(failed >> i & 1 and not failed & state), int(failed >> i & 1), int(failed == 1 << i), int(not failed & (state | 1 << i)))
        for failed in range(1 << n)
        for state, i in edges
    ]
    met = spark.createDataFrame(meets, "failed int, state int, filter int, removed int, fails int, alone int, kept int")
    total = lambda flag, count="documents": F.sum(F.col(flag) * F.col(count))
    at_edges = (
        failures.groupBy("part", "failed")
        .agg(*[F.sum(c).alias(c) for c in COUNTS])
        .join(F.broadcast(met), "failed")
        .groupBy("part", "state", "filter")
        .agg(
            total("kept").alias("kept"),
            total("removed").alias("removed"),
            (total("fails") - total("removed")).alias("redundant"),
            total("alone").alias("unique_fails"),
            total("removed", "good").alias("good_lost"),
            total("removed", "toxic").alias("toxic_lost"),
        )
    )
    weights = [(state, i, reaching[state] * leaving[state | 1 << i]) for state, i in edges]
    weighted = at_edges.join(F.broadcast(spark.createDataFrame(weights, "state int, filter int, orders long")), ["state", "filter"])
    shapley = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))
    steps = []
    for order in permutations(range(n)):
        state = 0
        for step, i in enumerate(order, start=1):
            steps.append(("".join(filters[j] for j in order), step, state, i))
            state |= 1 << i
    taken = spark.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return (
        weighted.withColumn("shapley", shapley)
        .join(F.broadcast(taken), ["state", "filter"])
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )


def quality_conditions(text: Column) -> list[Column]:
    """What fails a text: few words, many repeated words, many capitals, and signs of markup or code."""
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * capitals > 10 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by language and failed conditions, the last of which is being a repeat.

    A document is a repeat if a smaller ``doc_id`` has the same text anywhere in the table. NULL texts
    count as empty, a NULL language as an empty one, and a row without an id comes after all others.
    Texts are compared by digest, and the many copies of one text are counted where they are
    read, so that none of them share a task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    failed = documents.select(
        "doc_id",
        F.coalesce(F.col("lang"), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"),
        failure_bits(quality_conditions(text)).alias("failed"),
    )
    marked = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    kind = ["part", "failed", "good", "toxic"]
    rows = (
        failed.join(marked, "doc_id", "left")
        .na.fill(0, ["good", "toxic"])
        .groupBy("digest", F.col("doc_id").isNull().alias("unnamed"), "doc_id", *kind)
        .agg(F.count("*").alias("rows"))
    )
    copies = rows.groupBy("digest", *kind).agg(
        F.sum("rows").alias("rows"), F.min(F.struct("unnamed", "doc_id", "rows")).alias("first")
    )
    least = F.min("first").over(Window.partitionBy("digest"))  # a digest has one row for each kind at most
    repeat = 1 << 4
    first = F.col("first")["doc_id"].eqNullSafe(F.col("least")["doc_id"])
    originals = F.when(first, F.col("first")["rows"]).otherwise(0)
    split = F.array(
        F.struct(F.col("failed"), originals.alias("documents")),
        F.struct((F.col("failed") + repeat).alias("failed"), (F.col("rows") - originals).alias("documents")),
    )
    return (
        copies.withColumn("least", least)
        .select("part", "good", "toxic", F.inline(split))
        .groupBy("part", "failed")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum(F.col("documents") * F.col("good")).alias("good"),
            F.sum(F.col("documents") * F.col("toxic")).alias("toxic"),
        )
    )


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of five filters (A words, B repetition, C capitals, D signs, E repeats) for every language."""
    return audit(count_failures(read_table(spark, root, "documents"), read_table(spark, root, "labels")), "ABCDE")
