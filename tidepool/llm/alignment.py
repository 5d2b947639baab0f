"""Which tokens of two vocabularies cover the same bytes of a text.

A tokenised text is a sparse matrix with a row per token and a column per byte. The product of
one tokenizer's matrix with the other's transpose has an entry wherever two tokens share bytes.
Tokens also fall into groups, cut wherever both tokenizers end a token; the product of the
matrices of tokens and groups links all tokens of a group.

Matrices hold the column numbers of each row one after the other (compressed sparse rows), for
many texts at once. Texts never share a column, so their products don't mix.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import materialize, small_side

BATCH_BYTES = 1 << 20  # text aligned at once; a longer text is alone
#: Pre-tokenisation pattern of the byte-level vocabulary.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Sparse(NamedTuple):
    """Row ``i`` has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def runs(lengths: np.ndarray) -> Sparse:
    """Each row covers the next ``lengths[i]`` columns."""
    starts = np.concatenate(([0], np.cumsum(lengths)))
    return Sparse(starts, np.arange(starts[-1]))


def transpose(matrix: Sparse, n_columns: int) -> Sparse:
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    order = np.argsort(matrix.columns, kind="stable")
    counts = np.bincount(matrix.columns, minlength=n_columns)
    return Sparse(np.concatenate(([0], np.cumsum(counts))), rows[order])


def row_sums(left: Sparse, right: Sparse) -> np.ndarray:
    """Sum of each row of ``left @ right``, without forming the product."""
    sizes = np.diff(right.starts)[left.columns]
    return np.diff(np.concatenate(([0], np.cumsum(sizes)))[left.starts])


def product(left: Sparse, right: Sparse) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of ``left @ right``, row by row: a row of the product is the sum
    of those rows of ``right`` that the row of ``left`` names."""
    sizes = np.diff(right.starts)[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    columns = right.columns[np.repeat(right.starts[left.columns], sizes) + within]
    if len(rows) == 0:
        return rows, columns, rows
    rises = (rows[1:] > rows[:-1]) | (columns[1:] >= columns[:-1])
    if not rises.all():
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
    first = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1]))))
    return rows[first], columns[first], np.diff(np.append(first, len(rows)))


class Vocabulary(NamedTuple):
    """``encode`` gives the token ids of a text, and ``tokens`` the bytes of each id. The tokens of a
    text together cover a space and the text."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]


def byte_level(vocabulary: bytes) -> Vocabulary:
    """Byte-level BPE from a ``tokenizers`` file (JSON), whose ids are in the order of merges."""
    import tiktoken

    # Printable characters stand for themselves; the other bytes follow from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    content = json.loads(vocabulary)
    special = {t["id"] for t in content["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in content["model"]["vocab"].items() if i not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    bpe = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(lambda text: bpe.encode_ordinary(" " + text), tokens)


def pieces(model: bytes) -> Vocabulary:
    """A ``sentencepiece`` model with byte fallback, which puts a space before each text itself."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = map(processor.id_to_piece, range(processor.vocab_size()))
    tokens = [
        bytes([int(name[3:-1], 16)]) if processor.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(names)
    ]
    return Vocabulary(processor.encode, tokens)


COLUMNS = (
    "n_a long, n_b long, n_groups long, n_links long, n_shared long, groups string, "
    "links array<struct<a: int, b: int, n: int>>"
)


class Aligner:
    """Aligns texts, many at a time."""

    def __init__(self, a: Vocabulary, b: Vocabulary) -> None:
        self.a, self.b = a, b
        self.lengths = [np.array([len(t) for t in v.tokens]) for v in (a, b)]
        # Every id as text, with what may follow it in the list of groups.
        self.written = [f"{i}{end}" for v, ends in ((a, ",|"), (b, ",;")) for end in ends for i in range(len(v.tokens))]

    def _encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids by both vocabularies, or none if their tokens don't spell the text."""
        if not text:
            return [], []
        ids = self.a.encode(text), self.b.encode(text)
        whole = b" " + text.encode()
        spelled = all(b"".join(map(v.tokens.__getitem__, found)) == whole for v, found in zip((self.a, self.b), ids))
        return ids if spelled else ([], [])

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """One row of ``COLUMNS`` per text."""
        ids = [self._encode(text or "") for text in texts]
        counts = [np.array([len(found[side]) for found in ids], np.int64) for side in (0, 1)]
        flat = [np.array([i for found in ids for i in found[side]], np.int64) for side in (0, 1)]
        document = [np.repeat(np.arange(len(texts)), n) for n in counts]
        a, b = (runs(lengths[found]) for lengths, found in zip(self.lengths, flat))
        n_bytes = len(a.columns)

        left, right, _ = product(a, transpose(b, n_bytes))
        both_end = np.zeros(n_bytes + 1, np.int64)
        both_end[np.intersect1d(a.starts[1:], b.starts[1:], assume_unique=True)] = 1
        group_of_byte = np.cumsum(both_end)
        group = [group_of_byte[m.starts[:-1]] for m in (a, b)]
        n_groups = int(both_end.sum())
        of_group = [Sparse(np.arange(len(g) + 1), g) for g in group]
        shared = row_sums(of_group[0], transpose(of_group[1], n_groups))

        # In each group come the ids of a, then those of b; the last of each kind has its own ending.
        closes = [np.append(g[1:] != g[:-1], True)[: len(g)] for g in group]
        n_a, n_b = len(self.a.tokens), len(self.b.tokens)
        written = np.concatenate((flat[0] + n_a * closes[0], 2 * n_a + flat[1] + n_b * closes[1]))
        written = written[np.argsort(np.concatenate((2 * group[0], 2 * group[1] + 1)), kind="stable")].tolist()
        ends = np.cumsum(counts[0] + counts[1]).tolist()
        listed = ["".join(map(self.written.__getitem__, written[s:e]))[:-1] for s, e in zip([0, *ends], ends)]

        pair, times = np.unique((document[0][left] * n_a + flat[0][left]) * n_b + flat[1][right], return_counts=True)
        linked, pair_b = np.divmod(pair, n_b)
        linked, pair_a = np.divmod(linked, n_a)
        fields = [pa.array(x.astype(np.int32)) for x in (pair_a, pair_b, times)]
        offsets = pa.array(np.searchsorted(linked, np.arange(len(texts) + 1)).astype(np.int32))

        def per_document(where: np.ndarray, weights: np.ndarray | None = None) -> pa.Array:
            return pa.array(np.bincount(where, weights, len(texts)).astype(np.int64))

        firsts = document[0][np.flatnonzero(closes[0])]
        columns = [
            pa.array(counts[0]), pa.array(counts[1]), per_document(firsts), per_document(document[0][left]),
            per_document(document[0], shared), pa.array(listed, pa.string()),
            pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["a", "b", "n"])),
        ]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in COLUMNS.split(", ")[:6]] + ["links"])


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Align the tokens of each ``text`` by a byte-level vocabulary (a) and a piece model (b).

    The arguments are paths on the driver; their contents go to the executors. Returns the other
    columns of ``docs`` that aren't named here, and

    * ``n_a``, ``n_b``, ``n_groups``: numbers of tokens and groups;
    * ``n_links``: pairs of tokens that share bytes; ``n_shared``: pairs that share a group;
    * ``groups``: the ids, as ``a1,a2|b1;a3|b2,b3``;
    * ``links``: how often the document links an id of a with one of b, by shared bytes.

    Texts that are null, empty or changed by a tokenizer have no tokens.
    """
    contents = []
    for path in (byte_vocabulary, piece_model):
        with open(path, "rb") as file:
            contents.append(file.read())
    shipped = docs.sparkSession.sparkContext.broadcast(contents)
    made = {c.split(":")[0].split()[0] for c in COLUMNS.split(", ")[:7]}
    kept = [c for c in docs.columns if c not in made and c != "text"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level(shipped.value[0]), pieces(shipped.value[1]))
        for batch in batches:
            texts = batch.column(len(kept))
            first, held = 0, 0
            for i, text in enumerate([*texts, None]):
                size = len(text.as_buffer()) if text is not None and text.is_valid else 0
                if i == len(texts) or held + size > BATCH_BYTES and i > first:
                    part = batch.slice(first, i - first)
                    found = aligner.align(part.column(len(kept)).to_pylist())
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found.columns], [*kept, *found.schema.names])
                    first, held = i, 0
                held += size

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(kept).schema]
    return docs.select(*kept, "text").mapInArrow(align, ", ".join([*fields, COLUMNS]))


def link_scores(aligned: DataFrame) -> DataFrame:
    """Compare each document's links with those of the whole corpus.

    ``aligned`` is a written table with a unique ``row`` and the ``links`` of ``align_tokens``. Adds
    ``count_sum``, the corpus-wide counts of the id pairs summed over the document's links, and
    ``n_best``, its links whose pair is the most frequent of its id of b.
    """
    links = aligned.select("row", F.inline("links"))
    pairs = materialize(links.groupBy("a", "b").agg(F.sum("n").alias("count")), "token-pairs")
    most = pairs.groupBy("b").agg(F.max("count").alias("most"))
    counted = pairs.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    counted = materialize(counted, "token-pair-counts")
    scores = links.join(small_side(counted), ["a", "b"]).groupBy("row").agg(
        F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    zero = F.lit(0).cast("long")
    scores = aligned.join(scores, "row", "left")
    return scores.withColumns({c: F.coalesce(c, zero) for c in ("n_best", "count_sum")})
