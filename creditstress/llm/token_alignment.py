"""Aligns the tokens that two tokenizers make of the same text.

Both encode the text, a byte-level vocabulary (A) and a SentencePiece model (B).
Every token covers a range of bytes. The tokens of both sides are sorted by where
they start, and a group ends where the next start has reached the furthest end so
far: there both sides have a border. Within a group, tokens that share bytes are
paired; a pair that also ends together is a link. How often two ids are linked in
the whole corpus tells which token of A stands for one of B.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditstress.llm.common import stored, text_slices
from creditstress.llm.pieces import SPACE, processor, ranges

#: How byte-level vocabularies cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder fails on longer runs of white space.
LONG_SPACE = re.compile(r"\s{1000}")
#: Bytes of text that are aligned at once, about.
BLOCK_BYTES = 1_000_000
INTEGERS = T.ArrayType(T.IntegerType())
LINK = T.StructType().add("a", T.IntegerType()).add("b", T.IntegerType()).add("times", T.IntegerType())


class Tokenizer:
    """An encoding function, and the bytes that each token id stands for."""

    def __init__(self, encode: Callable[[str], list[int]], texts: list[bytes]) -> None:
        self.encode, self.texts = encode, texts
        self.lengths = np.array([len(text) for text in texts])


@lru_cache(2)
def exact_tokenizer(path: str) -> tokenizers.Tokenizer:
    known = tokenizers.Tokenizer.from_file(path)
    known.encode_special_tokens = True
    return known


@lru_cache(2)
def byte_tokenizer(path: str) -> Tokenizer:
    """The byte-level vocabulary in a JSON file of the ``tokenizers`` library. Special tokens in a text are plain text."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    # Bytes that can't be printed are written as characters from 256 on, in order.
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    special = {token["content"] for token in stored["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, entry)): i for entry, i in stored["model"]["vocab"].items() if entry not in special}
    texts = [b""] * (max(stored["model"]["vocab"].values()) + 1)
    for text, i in ranks.items():
        texts[i] = text
    fast = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return exact_tokenizer(path).encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return Tokenizer(encode, texts)


@lru_cache(2)
def piece_tokenizer(path: str) -> Tokenizer:
    """The SentencePiece model in a file. It puts a space before each text by itself."""
    known = processor(path)

    def text(i: int) -> bytes:
        piece = known.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if known.is_byte(i) else piece.replace(SPACE, " ").encode()

    return Tokenizer(known.encode, [text(i) for i in range(known.get_piece_size())])


def groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two rows of adjoining tokens over the same bytes, given where each token ends.

    Returns how many tokens of A and of B each group has, and all pairs of
    tokens that share bytes, as their numbers in A and in B.
    """
    starts = np.concatenate([[0], ends_a[:-1], [0], ends_b[:-1]]) if len(ends_a) else np.zeros(0, np.int64)
    side = np.repeat([0, 1], [len(ends_a), len(ends_b)])
    order = np.lexsort((side, starts))
    starts, side = starts[order], side[order]
    reached = np.maximum.accumulate(np.concatenate([ends_a, ends_b])[order])
    opens = np.flatnonzero(np.r_[True, starts[1:] >= reached[:-1]][: len(starts)])
    in_b = np.add.reduceat(side, opens) if len(opens) else side
    in_a = np.diff(np.append(opens, len(side))) - in_b
    # At each start, the tokens of either side that began last are the ones that overlap from there on.
    last = np.flatnonzero(np.r_[starts[1:] > starts[:-1], True][: len(starts)])
    seen_b = np.cumsum(side)
    return in_a, in_b, last - seen_b[last], seen_b[last] - 1


def encode(text: str | None, a: Tokenizer, b: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of A and B; none if one of them doesn't give the text back whole."""
    if text:
        ids, whole = (a.encode(" " + text), b.encode(text)), (" " + text).encode()
        if all(b"".join(map(known.texts.__getitem__, own)) == whole for known, own in zip((a, b), ids)):
            return np.array(ids[0], np.int32), np.array(ids[1], np.int32)
    return np.zeros(0, np.int32), np.zeros(0, np.int32)


DIGITS = np.array([str(i) for i in range(100_000)], "S5").view(np.uint8).reshape(-1, 5)


def written_groups(tokens_a: np.ndarray, tokens_b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> bytes:
    """The groups of a text as ``a1,a2|b1;a3|b2,b3``."""
    begins = np.cumsum(sizes_a + sizes_b) - sizes_a - sizes_b
    written = np.zeros((len(tokens_a) + len(tokens_b), 6), np.uint8)
    written[:, 5] = ord(",")
    for tokens, sizes, start, end in ((tokens_a, sizes_a, begins, "|"), (tokens_b, sizes_b, begins + sizes_a, ";")):
        written[ranges(start, sizes), :5] = DIGITS[tokens]
        written[start + sizes - 1, 5] = ord(end)
    return written.tobytes().translate(None, b"\x00")[:-1]


def lists(rows: list[np.ndarray]) -> pa.ListArray:
    flat = pa.array(np.concatenate([np.zeros(0, np.int32), *rows]).astype(np.int32))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), flat)


def align_batch(texts: pa.Array, a: Tokenizer, b: Tokenizer) -> list[pa.Array]:
    """The columns of ``aligned_tokens`` for some texts. They are aligned in one go: both sides end where a text ends."""
    rows = [encode(text.as_py(), a, b) for text in texts]
    ids = [np.concatenate([np.zeros(0, np.int32), *own]) for own in zip(*rows)]
    in_a, in_b, first, second = groups(*(np.cumsum(side.lengths[own]) for side, own in zip((a, b), ids)))
    last = np.cumsum([len(own) for own, _ in rows])
    border = np.searchsorted(np.cumsum(in_a), last, "right")[:-1]
    sizes = list(zip(np.split(in_a, border), np.split(in_b, border)))
    links, digests = [], []
    for tokens, in_group in zip(rows, sizes):
        # Of the tokens that overlap in a group, the last ones of both sides end together, and no others.
        ends = [own[np.cumsum(size) - 1] for own, size in zip(tokens, in_group)]
        codes, times = np.unique(ends[0].astype(np.int64) << 32 | ends[1], return_counts=True)
        links.append((codes >> 32, codes & 0xFFFFFFFF, times))
        digests.append(hashlib.sha256(written_groups(*tokens, *in_group)).hexdigest() if len(tokens[0]) else "")
    parts = [lists(list(part)) for part in zip(*links)]
    counts = [[len(own) for own, _ in rows], [len(own) for _, own in rows], [len(size) for size, _ in sizes]]
    overlaps = np.diff(np.searchsorted(first, last, "left"), prepend=0)
    return [
        *map(lists, map(list, zip(*rows))), *map(lists, map(list, zip(*sizes))), *(pa.array(count, pa.int64()) for count in (*counts, overlaps)),
        pa.ListArray.from_arrays(parts[0].offsets, pa.StructArray.from_arrays([part.values for part in parts], LINK.names)), pa.array(digests),
    ]


def aligned_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the tokens of both sides and how they group.

    ``tokens_a`` are the ids of a space and the text under the byte-level
    vocabulary, ``tokens_b`` those of the text under the SentencePiece model.
    ``sizes_a`` and ``sizes_b`` say how many of them each group has in turn. ``n_a``, ``n_b`` and
    ``n_groups`` count tokens and groups, ``n_overlaps`` pairs of tokens that share bytes. ``links``
    has the ids of tokens that end together, and how many ``times`` they do.
    ``groups_sha256`` is a digest of all groups, see ``written_groups``.

    Null and empty texts have no tokens and an empty digest, as have those that
    one of the two can't give back whole. Every executor reads both files by
    their paths. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind = T.StructType([docs.schema["doc_id"]])
    for name in ("tokens_a", "tokens_b", "sizes_a", "sizes_b"):
        kind = kind.add(name, INTEGERS)
    for name in ("n_a", "n_b", "n_groups", "n_overlaps"):
        kind = kind.add(name, T.LongType())
    kind = kind.add("links", T.ArrayType(LINK)).add("groups_sha256", T.StringType())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = (byte_tokenizer(byte_vocabulary), piece_tokenizer(piece_model))
        for batch in text_slices(batches, BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *align_batch(batch.column("text"), *sides)], kind.names)

    return docs.mapInArrow(align, kind)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often the ids ``a`` and ``b`` are linked in all documents, and whether no other ``a`` is linked to ``b`` more often.

    Of two tokens that end together, one ends with the other's bytes. So there are
    at most as many rows as both vocabularies have bytes, however large the corpus.
    """
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("n"))
    most = Window.partitionBy("b")
    return pairs.select("a", "b", "n", (F.col("n") == F.max("n").over(most)).alias("best"))


def scored_alignments(aligned: DataFrame) -> DataFrame:
    """The rows of ``aligned_tokens``, without tokens and groups, and how their links stand in the whole corpus.

    ``n_links`` counts a row's links, ``n_best`` those to the token of A that the
    token of B is linked to most often in the corpus (or as often as to
    another). ``count_sum`` adds up the ``link_counts`` of all its links.
    """
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "groups_sha256"]
    rows = stored(aligned.select(F.monotonically_increasing_id().alias("row"), *columns, "links"), "aligned-documents")
    counts = stored(link_counts(rows), "link-counts")
    # Small enough for every executor: link_counts says why.
    links = rows.select("row", F.inline("links")).join(F.broadcast(counts), ["a", "b"])
    sums = {"n_links": F.col("times"), "n_best": F.when(F.col("best"), F.col("times")).otherwise(0), "count_sum": F.col("times") * F.col("n")}
    scores = links.groupBy("row").agg(*(F.sum(value).alias(name) for name, value in sums.items()))
    return rows.join(scores, "row", "left").select(*columns, *(F.coalesce(name, F.lit(0)).alias(name) for name in sums))
