"""Balanced shards by consistent hashing with bounded loads.

Every shard owns many points (virtual nodes) on a ring of hash values, and a row belongs to
the next point clockwise of its own hash. Every shard may hold its fair share of the rows
and no more; rows that find their shard full go on clockwise to the next one with room. The
counts of two shards therefore differ by one at most, and another number of shards moves few
rows beyond those that the new shard needs.

Only the number of rows between neighbouring points matters for who goes where, so the walk
around the ring works on ``shards * VIRTUAL_NODES`` counts, however many rows there are. Rows
are then numbered within slices of each stretch of the ring, which gives every row its
shard and a gapless position in it without sorting a shard as a whole. Equal rows are counted
first and numbered as one, so repeated rows do not pile up anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corbel.sources.tables import read_table

#: Points of each shard on the ring.
VIRTUAL_NODES = 64
#: Parts in which the rows of one stretch of the ring are numbered.
SLICES = 64
#: Copies of a row that are written out by one task at a time.
RUN = 10_000


def ring_plan(counts: dict[int, int], points: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Who goes where: ``(stretch, first, last, shard, slot)`` for runs of row numbers.

    ``points`` names the shard of each point, clockwise; ``counts`` holds the rows of the
    stretch that ends at each point. Rows ``first`` to ``last`` (exclusive) of a stretch go
    to ``shard``, from position ``slot`` on. Shards keep their own rows as far as they fit;
    the rest goes on clockwise.
    """
    shards, total = max(points) + 1, sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    plan, waiting = [], []

    def place(stretch: int, first: int, last: int, shard: int) -> int:
        taken = min(last - first, room[shard] - filled[shard])
        if taken:
            plan.append((stretch, first, first + taken, shard, filled[shard]))
            filled[shard] += taken
        return first + taken

    overflow = {}
    for stretch, shard in enumerate(points):
        own = counts.get(stretch, 0)
        rest = place(stretch, 0, own, shard)
        if rest < own:
            overflow[stretch] = (rest, own)
    for lap in range(2):
        for stretch, shard in enumerate(points):
            moved = []
            for source, first, last in waiting:
                rest = place(source, first, last, shard)
                if rest < last:
                    moved.append((source, rest, last))
            waiting = moved
            if lap == 0 and stretch in overflow:
                waiting.append((stretch, *overflow[stretch]))
    return plan


def _ring(spark: SparkSession, shards: int) -> list[tuple[int, int]]:
    """The points of all shards, clockwise, as ``(hash, shard)``."""
    rows = spark.range(shards * VIRTUAL_NODES).select(
        F.floor(F.col("id") / VIRTUAL_NODES).cast("int").alias("shard"),
        F.xxhash64(F.lit("point"), F.col("id")).alias("at"),
    )
    return sorted((r["at"], r["shard"]) for r in rows.collect())


def shard_rows(rows: DataFrame, key: str | Column, shards: int = 16) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard).

    ``key`` decides a row's place on the ring; rows with a NULL key share one place. Equal rows
    are interchangeable and each gets a slot of its own. An empty table gives an empty result.
    Columns of ``rows`` named ``shard`` or ``slot`` are replaced. Column types must be
    groupable (no maps).
    """
    spark = rows.sparkSession
    points = _ring(spark, shards)
    hashes = F.array(*[F.lit(at) for at, _ in points])
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    own = [f"own{i}" for i in range(len(names))]  # apart from the names used here
    key = rows[key] if isinstance(key, str) else key
    # the first point at or after the row's hash; past the last one the ring starts again
    place = F.lit(len(points)) - F.size(F.filter(hashes, lambda at: at >= F.col("_hash")))
    placed = (
        rows.select(*[F.col(f"`{name}`").alias(new) for name, new in zip(names, own)], F.xxhash64(F.lit("row"), key).alias("_hash"))
        .groupBy(*own, "_hash")
        .agg(F.count("*").alias("_copies"))
        .withColumn("_stretch", F.pmod(place, F.lit(len(points))))
        .withColumn("_slice", F.pmod(F.xxhash64(*own), F.lit(SLICES)).cast("int"))
    )
    sizes = placed.groupBy("_stretch", "_slice").agg(F.sum("_copies").alias("n")).collect()
    counts: dict[int, int] = {}
    begins = []
    for r in sorted(sizes):
        begins.append((r["_stretch"], r["_slice"], counts.get(r["_stretch"], 0)))
        counts[r["_stretch"]] = counts.get(r["_stretch"], 0) + r["n"]
    plan = ring_plan(counts, [shard for _, shard in points])

    before = Window.partitionBy("_stretch", "_slice").orderBy("_hash", *own).rowsBetween(Window.unboundedPreceding, -1)
    numbered = (
        placed.join(F.broadcast(_table(spark, begins, "_stretch int, _slice int, _begin long")), ["_stretch", "_slice"])
        .withColumn("_first", F.col("_begin") + F.coalesce(F.sum("_copies").over(before), F.lit(0)))
        .withColumn("_last", F.col("_first") + F.col("_copies"))
    )
    runs = _table(spark, plan, "_of int, _from long, _to long, shard int, _slot long")
    spans = (
        numbered.join(
            F.broadcast(runs),
            (F.col("_stretch") == F.col("_of")) & (F.col("_first") < F.col("_to")) & (F.col("_last") > F.col("_from")),
        )
        .withColumn("_a", F.col("_slot") + F.greatest("_first", "_from") - F.col("_from"))
        .withColumn("_b", F.col("_slot") + F.least("_last", "_to") - F.col("_from"))
    )
    parts = spans.withColumn("_part", F.explode(F.sequence("_a", F.col("_b") - 1, F.lit(RUN))))
    return parts.withColumn(
        "slot", F.explode(F.sequence("_part", F.least(F.col("_part") + RUN, F.col("_b")) - 1))
    ).select(*[F.col(new).alias(name) for name, new in zip(names, own)], "shard", "slot")


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table held in the plan itself."""
    names = [column.split()[0] for column in schema.split(", ")]
    text = "[" + ",".join("{" + ",".join(f'"{n}":{v}' for n, v in zip(names, row)) + "}" for row in rows) + "]"
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema.replace(' ', ':').replace(',:', ',')}>>")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents over 16 shards: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 length plus one and ``text_crc32`` its checksum (a NULL text
    counts as no bytes). The law kept is ``rows``: shard sizes differ by one row at most.
    """
    documents = read_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
    )
    return shard_rows(documents, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
