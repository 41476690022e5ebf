"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

A text is split into pieces (words with their leading space, numbers, runs of signs, white
space), and every piece is encoded by itself. Within a task each distinct piece is encoded
once: its bytes become rows (piece, position, token), and a recursive query joins neighbouring
tokens with the table of merges and contracts the piece's pair of lowest rank, leftmost
first, until no pair can be merged. Ordered aggregation puts the tokens' bytes together again
to decode. Python workers keep known pieces between tasks, up to a bounded number.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from corbel.llm.text_columns import slabs
from corbel.llm.text_hashing import word_hashes
from corbel.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Characters split at once.
SLAB_CHARACTERS = 1 << 20
#: Pieces that a worker remembers before it starts afresh.
KNOWN_PIECES = 1_500_000
#: Merge steps of one recursive query; unfinished pieces go into the next query.
STEPS = 64

_OTHER, _LETTER, _NUMBER, _SPACE = 0, 1, 2, 3
_WHITE_SPACE = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Pieces of more bytes have their lowest pair contracted wherever it occurs, not only leftmost,
#: which gives the same tokens in far fewer steps.
LONG_PIECE = 64

# In both queries a row of ``step`` is a token at byte ``p`` of piece ``w`` after ``i`` steps, and ``m``
# is what it merges into with its right neighbour. Ids are ranks, so the lowest id merges first.
_STEPS = """
WITH RECURSIVE step(i, w, p, t, m) AS (
    SELECT 0, w, p, t, merged FROM (SELECT w, p, t, lead(t) OVER (PARTITION BY w ORDER BY p) AS right_t FROM start)
    LEFT JOIN merges ON pair = t::BIGINT * 1048576 + right_t
  UNION ALL
    SELECT i, w, p, t, merged FROM (
        SELECT i, w, p, t, lead(t) OVER (PARTITION BY w ORDER BY p) AS right_t FROM ({contracted}) WHERE NOT gone)
    LEFT JOIN merges ON pair = t::BIGINT * 1048576 + right_t
)
SELECT w, list(t ORDER BY p) AS ids, count(m) > 0 AS unfinished
FROM step GROUP BY w, i HAVING count(m) = 0 OR i = {steps}
"""
_LEFTMOST = """
    SELECT s.i + 1 AS i, s.w, s.p, CASE WHEN s.p = b.at THEN b.best ELSE s.t END AS t, s.left_p IS NOT DISTINCT FROM b.at AS gone
    FROM (SELECT *, lag(p) OVER (PARTITION BY w ORDER BY p) AS left_p FROM step WHERE i < {steps}) s
    JOIN (SELECT w, min(m) AS best, min_by(p, m * 4294967296 + p) AS at FROM step WHERE m IS NOT NULL GROUP BY w) b
    ON s.w = b.w
"""
_EVERYWHERE = """
    SELECT i, w, p, CASE WHEN hit THEN best ELSE t END AS t,
           coalesce(lag(hit) OVER (PARTITION BY w ORDER BY p), false) AS gone
    FROM (
        SELECT i + 1 AS i, w, p, t, best, coalesce(m = best, false) AND (n - 1 - coalesce(max(CASE WHEN m IS DISTINCT FROM best THEN n END)
               OVER (PARTITION BY w ORDER BY n), 0)) % 2 = 0 AS hit
        FROM (SELECT *, min(m) OVER (PARTITION BY w) AS best, row_number() OVER (PARTITION BY w ORDER BY p) AS n
              FROM step WHERE i < {steps})
        WHERE best IS NOT NULL)
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _character_kinds() -> np.ndarray:
    kinds = np.array([{"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
    kinds[_WHITE_SPACE] = _SPACE
    return kinds


def split_pieces(characters: np.ndarray, text_starts: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pieces begin in ``characters`` (code points of whole texts, one after another).

    A piece is a run of letters, of numbers or of other signs, with one space before it if
    there is one; or a run of white space up to that space. After a run of white space that
    ends in another character, that character is a piece too. An apostrophe that begins a
    piece forms one with a following s, t, m, d, re, ve or ll.
    """
    size = len(characters)
    kind = kinds[characters]
    first = np.zeros(size + 1, dtype=bool)
    first[text_starts] = True
    first[size] = True
    begins = first[:-1].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    space = kind == _SPACE
    before_word = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:-1])  # last white space before something else
    begins[before_word] = True
    begins[before_word[characters[before_word] == 32] + 1] = False
    quotes = np.flatnonzero((characters == 39) & begins)
    ahead = np.r_[characters, np.zeros(2, characters.dtype)]
    one, two = ahead[quotes + 1], ahead[quotes + 2]
    single = np.isin(one, [ord(c) for c in "stmd"]) & ~first[quotes + 1]
    double = np.zeros(len(quotes), dtype=bool)
    for a, b in ("re", "ve", "ll"):
        double |= (one == ord(a)) & (two == ord(b))
    double &= ~first[quotes + 1] & ~first[np.minimum(quotes + 2, size)]
    for short, length in ((quotes[single], 2), (quotes[double], 3)):
        begins[short + 1] = False
        after = short + length
        begins[after[after < size]] |= kind[after[after < size]] != _SPACE
    return np.flatnonzero(begins)


class Sequences:
    """Arrays that are numbered as they come and kept in one, which takes a fraction of an object for each."""

    def __init__(self, kind: type):
        self.values = np.zeros(0, kind)
        self.ends = np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.ends) - 1

    def __getitem__(self, number: int) -> bytes:
        return self.values[self.ends[number] : self.ends[number + 1]].tobytes()

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        """Take in sequences of these lengths, which ``values`` holds one after another."""
        self.values = np.concatenate([self.values, values.astype(self.values.dtype, copy=False)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths, dtype=np.int64)])

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        """The sequences with these numbers, one after another."""
        starts = self.ends[numbers]
        lengths = self.ends[numbers + 1] - starts
        ends = np.cumsum(lengths)
        return self.values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class PieceCoder:
    """Encodes and decodes pieces by a rank file, and remembers those it has seen.

    ``decodes`` tells whether seen pieces are decoded again too, which takes time and memory.
    """

    def __init__(self, rank_file: str, decodes: bool = True):
        self.decodes = decodes
        self.ranks = read_ranks(rank_file)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.kinds = _character_kinds()
        merges = [
            (self.ranks[token[:cut]] * 1048576 + self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ]
        self.tables = {
            "merges": pa.table({"pair": [m[0] for m in merges], "merged": pa.array([m[1] for m in merges], pa.int32())}),
            "vocabulary": pa.table({"id": pa.array(self.ranks.values(), pa.int32()), "hex": [t.hex() for t in self.ranks]}),
        }
        self.forget()

    @cached_property
    def db(self) -> duckdb.DuckDBPyConnection:
        db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        for name, table in self.tables.items():
            db.register("incoming", table)
            db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
            db.unregister("incoming")
        return db

    def rest(self) -> None:
        """Give back the memory that queries leave behind, which a worker would hold through all later tasks."""
        if "db" in self.__dict__:
            self.db.close()
            del self.db
        pa.default_memory_pool().release_unused()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of known pieces, sorted
        self.slots = np.zeros(0, np.int32)  # their places in ``ids`` and ``decoded``
        self.ids = Sequences(np.int32)
        self.decoded = Sequences(np.uint8)

    def _merge(self, pieces: list[np.ndarray], query: str) -> list[list[int]]:
        """Contract pairs in every piece (token ids) until none is left."""
        done: list[list[int]] = [[]] * len(pieces)
        open_pieces = list(range(len(pieces)))
        while open_pieces:
            lengths = np.array([len(pieces[w]) for w in open_pieces])
            self.db.register(
                "start",
                pa.table(
                    {
                        "w": np.repeat(np.arange(len(open_pieces), dtype=np.int32), lengths),
                        "p": np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths),
                        "t": np.concatenate([pieces[w] for w in open_pieces]),
                    }
                ),
            )
            unfinished = []
            for w, ids, more in self.db.execute(query).fetchall():
                piece = open_pieces[w]
                if more:
                    pieces[piece] = np.array(ids, dtype=np.int32)
                    unfinished.append(piece)
                else:
                    done[piece] = ids
            open_pieces = unfinished
        return done

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of every piece."""
        out: list[list[int]] = [[self.ranks[p]] if p in self.ranks else [] for p in pieces]
        for long, contracted in ((False, _LEFTMOST), (True, _EVERYWHERE)):
            todo = [i for i, p in enumerate(pieces) if p and not out[i] and (len(p) > LONG_PIECE) == long]
            query = _STEPS.replace("{contracted}", contracted).replace("{steps}", str(STEPS))
            for i, ids in zip(todo, self._merge([self.byte_ids[np.frombuffer(pieces[i], np.uint8)] for i in todo], query)):
                out[i] = ids
        return out

    def decode(self, sequences: list[list[int]]) -> list[bytes]:
        """The bytes that every sequence of token ids stands for."""
        lengths = np.array([len(s) for s in sequences], dtype=np.int64)
        flat = np.fromiter((t for s in sequences for t in s), np.int32, count=int(lengths.sum()))
        self.db.register(
            "tokens",
            pa.table({"w": np.repeat(np.arange(len(sequences)), lengths), "p": np.arange(len(flat)), "id": flat}),
        )
        rows = self.db.execute("SELECT w, string_agg(hex, '' ORDER BY p) FROM tokens JOIN vocabulary USING (id) GROUP BY w")
        out = [b""] * len(sequences)
        for w, text in rows.fetchall():
            out[w] = bytes.fromhex(text)
        return out

    def _learn(self, pieces: list[bytes], hashes: np.ndarray) -> None:
        """Remember new pieces, given in the order of their hashes."""
        slots = len(self.ids) + np.arange(len(pieces))
        ids = self.encode_pieces(pieces)
        lengths = np.array([len(i) for i in ids])
        self.ids.add(np.fromiter(chain.from_iterable(ids), np.int32, count=int(lengths.sum())), lengths)
        if self.decodes:
            decoded = self.decode(ids)
            self.decoded.add(np.frombuffer(b"".join(decoded), np.uint8), np.array([len(d) for d in decoded]))
        places = np.searchsorted(self.hashes, hashes)
        self.slots = np.insert(self.slots, places, slots)
        self.hashes = np.insert(self.hashes, places, hashes)

    def look_up(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text the slots of its pieces in ``ids`` and ``decoded``."""
        joined = "".join(texts)
        lengths = np.array([len(t) for t in texts])
        edges = np.r_[0, np.cumsum(lengths)]
        characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = split_pieces(characters, edges[:-1][lengths > 0], self.kinds) if joined else np.zeros(0, np.int64)
        ends = np.r_[starts[1:], len(characters)] if joined else starts
        hashes = word_hashes(characters.astype(np.uint64) + np.uint64(1), starts, ends)
        distinct, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        if len(new):
            self._learn([joined[starts[i] : ends[i]].encode() for i in where[new].tolist()], distinct[new])
        slots = self.slots[np.searchsorted(self.hashes, distinct)][inverse]
        bounds = np.searchsorted(starts, edges).tolist()
        for a, b in zip(bounds, bounds[1:]):
            yield slots[a:b]


_coders: dict[tuple[str, bool], PieceCoder] = {}


def _coder(rank_file: str, decodes: bool = True) -> PieceCoder:
    place = rank_file, decodes
    if place not in _coders:
        _coders[place] = PieceCoder(rank_file, decodes)
    if len(_coders[place].ids) > KNOWN_PIECES:
        _coders[place].forget()
    return _coders[place]


def _slabs(texts: list[str]) -> Iterator[list[str]]:
    """Neighbouring texts, up to about ``SLAB_CHARACTERS`` together."""
    slab, size = [], 0
    for text in texts:
        slab.append(text)
        size += len(text)
        if size >= SLAB_CHARACTERS:
            yield slab
            slab, size = [], 0
    if slab:
        yield slab


def _encode_batches(rank_file: str, digests: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches, -1):
            ids, decoded, counts = [], [], []
            for slab in _slabs([t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]):
                coder = _coder(rank_file, digests)
                for slots in coder.look_up(slab):
                    tokens = coder.ids.joined(slots)
                    counts.append(len(tokens))
                    if digests:
                        ids.append(hashlib.sha256(tokens.astype("<u4")).hexdigest())
                        decoded.append(hashlib.sha256(coder.decoded.joined(slots)).hexdigest())
                    else:
                        ids.append(tokens)
            kept = {name: batch.column(i) for i, name in enumerate(batch.schema.names[:-1])}
            if digests:
                new = {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(ids, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())}
            else:
                new = {"token_ids": pa.array(ids, pa.list_(pa.int32()))}
            yield pa.record_batch(kept | new)
        if (rank_file, digests) in _coders:
            _coders[rank_file, digests].rest()

    return encode


def encode_column(rows: DataFrame, text: str, rank_file: str) -> DataFrame:
    """``rows`` with ``token_ids``, the token ids of column ``text`` (NULL or empty text: none).

    A column of ``rows`` already named ``token_ids`` is replaced. No special tokens are used.
    """
    kept = [c for c in rows.columns if c != "token_ids"]
    source = rows.select(*kept, F.col(text).cast("string").alias("_encoded_text"))
    schema = source.drop("_encoded_text").schema.add("token_ids", ArrayType(IntegerType()))
    return source.mapInArrow(_encode_batches(rank_file, digests=False), schema)


def decode_column(rows: DataFrame, token_ids: str, rank_file: str) -> DataFrame:
    """``rows`` with ``decoded``, the bytes that the ids in column ``token_ids`` stand for (NULL: none)."""
    kept = [c for c in rows.columns if c != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _coder(rank_file).decode([ids or [] for ids in batch.column(len(kept)).to_pylist()])
            columns = {name: batch.column(i) for i, name in enumerate(kept)}
            yield pa.record_batch(columns | {"decoded": pa.array(texts, pa.binary())})

    source = rows.select(*kept, F.col(token_ids).alias("_decoded_ids"))
    return source.mapInArrow(decode, source.drop("_decoded_ids").schema.add("decoded", "binary"))


def default_rank_file() -> str:
    """The rank file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row's text, encoded and decoded again.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers, ``decoded_sha256``
    the decoded bytes. A NULL text counts as empty.
    """
    source = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = source.drop("text").schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return source.mapInArrow(_encode_batches(rank_file, digests=True), schema)


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of every document through the 50k vocabulary: :func:`token_digests`."""
    return token_digests(read_table(spark, root, "documents"), default_rank_file())


def tokenized(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """``documents`` with the ``token_ids`` of their texts."""
    return encode_column(documents, "text", default_rank_file())
