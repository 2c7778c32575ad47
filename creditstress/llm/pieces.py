"""SentencePiece encoding by suffix-array matching, and decoding.

Texts are cut into units, each a run of spaces with the word after it, which no
piece crosses. The distinct units of a batch are laid end to end and all their
suffixes sorted once. A binary search then finds every occurrence of every
piece of the vocabulary: these are edges from where a piece starts to where it
ends. Sorted by position, they are relaxed from left to right.

Byte-pair models encode every start of a unit in one way only, so each position
keeps a single incoming edge: that of the piece which could stand next to the
piece before it, with no merge across their border. ``Vocabulary`` holds what
this test needs, taken from the merges inside each piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditstress.llm.common import text_slices

#: The sign for a space in pieces.
SPACE = "▁"
UNIT = re.compile(" +[^ ]*")
#: Bytes of units that are indexed at once, about.
INDEX_BYTES = 500_000
#: Bytes of text that a task encodes at once, about.
TEXT_BYTES = 4_000_000
#: Stands between units; no byte of UTF-8.
BORDER = 0xFF
NEVER = np.iinfo(np.int32).max


def processor(model: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model)


def vocabulary_words(model: str) -> list[str]:
    """Whole words of three letters or more in a SentencePiece model, the commonest first."""
    known = processor(model)
    pieces = (known.id_to_piece(i) for i in range(known.get_piece_size()))
    return [p[1:] for p in pieces if p.startswith(SPACE) and len(p) > 3 and p[1:].isalpha()]


def merges_of(piece: str, order: dict[str, int]) -> tuple[list[str], list[tuple[int, int]]]:
    """Merge the characters of a piece as encoding does: the symbols left, and the order and place of each merge."""
    symbols, done = list(piece), []
    while True:
        joined = [(order[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in order]
        if not joined:
            return symbols, done
        rank, i = min(joined)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        done.append((rank, i))


class Vocabulary:
    """A byte-pair model as arrays: its pieces, and how the symbols at their borders change while they merge."""

    def __init__(self, model: str) -> None:
        known = processor(model)
        size = known.get_piece_size()
        special = [known.is_control(i) or known.is_unknown(i) or known.is_byte(i) or known.is_unused(i) for i in range(size)]
        self.ids = {known.id_to_piece(i).replace(SPACE, " "): i for i in range(size) if not special[i]}
        if any(" " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError(f"{model}: pieces that hold several words are not supported")
        if known.normalize("ﬁ  Ａ") != f"{SPACE}ﬁ{SPACE * 2}Ａ":
            raise ValueError(f"{model}: models that rewrite characters are not supported")
        by_score = sorted(self.ids, key=lambda piece: (-known.get_score(self.ids[piece]), self.ids[piece]))
        order = {piece: rank for rank, piece in enumerate(by_score)}
        self.byte_ids = np.array([known.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
        self.texts = [b""] * size
        for piece, i in self.ids.items():
            self.texts[i] = piece.encode()
        for byte, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([byte])
        self.lengths = np.array([len(text) for text in self.texts])
        self.letters = np.frombuffer(b"".join(self.texts), np.uint8)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.single = np.array([len(text.decode("utf-8", "ignore")) == 1 for text in self.texts]) & (self.lengths > 0)
        self.single[self.byte_ids] = False
        self._borders(order)
        self._pairs(order)
        self._keys()

    def _borders(self, order: dict[str, int]) -> None:
        """Per piece, the symbols that stood at its left and right border in turn, and when each was replaced.

        ``when`` orders the replacements of neighbouring pieces: a merge waits
        until all better ones are done. ``until`` is the worst merge that was
        done while a symbol stood: a better merge across the border would have come first.
        """
        found: dict[bool, dict[int, list[tuple[int, int, int]]]] = {True: {}, False: {}}
        reachable = []
        for piece, i in self.ids.items():
            symbols, done = merges_of(piece, order)
            if len(symbols) > 1:
                continue
            reachable.append(i)
            for left in (True, False):
                at_border, steps, worst, when = piece[0] if left else piece[-1], [], -1, -1
                text = list(piece)
                for rank, place in done:
                    text[place : place + 2] = [text[place] + text[place + 1]]
                    worst, when = max(worst, rank), max(when, rank)
                    now = text[0] if left else text[-1]
                    if now != at_border:
                        steps.append((self.ids.get(at_border, -1), when, worst))
                        at_border, worst = now, -1
                found[left][i] = [*steps, (self.ids.get(at_border, -1), NEVER, NEVER)]
        self.reachable = np.array(reachable)
        depth = max((len(steps) for side in found.values() for steps in side.values()), default=1)
        self.borders = {}
        for left, side in found.items():
            table = np.full((3, len(self.texts), depth), NEVER, np.int32)
            table[0] = -1
            for i, steps in side.items():
                table[:, i, : len(steps)] = np.array(steps).T
            self.borders[left] = table

    def _pairs(self, order: dict[str, int]) -> None:
        """All pairs of pieces that merge into one, sorted, with the order of that merge."""
        pairs = {}
        for piece in self.ids:
            for cut in range(1, len(piece)):
                a, b = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a * len(self.texts) + b] = order[piece]
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_order = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def _keys(self) -> None:
        """The least and the greatest text that starts with each reachable piece, packed like suffixes."""
        self.width = -(-int(self.lengths[self.reachable].max()) // 8) * 8
        self.keys = []
        for filler in (b"\x00", b"\xff"):
            padded = b"".join(self.texts[i].ljust(self.width, filler) for i in self.reachable)
            self.keys.append(list(np.frombuffer(padded, ">u8").reshape(-1, self.width // 8).T.astype(np.uint64)))

    def merge_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The order of the merge of each pair of symbols, ``NEVER`` for pairs that make no piece."""
        codes = left.astype(np.int64) * len(self.texts) + right
        if not len(self.pairs):
            return np.full(len(codes), NEVER)
        at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        return np.where((self.pairs[at] == codes) & (left >= 0) & (right >= 0), self.pair_order[at], NEVER)

    def stand_together(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether encoding can leave each pair of pieces side by side: no merge crosses their border at any time."""
        apart = np.ones(len(left), bool)
        open_ = np.arange(len(left))
        i, j = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
        ends, starts = self.borders[False], self.borders[True]
        while len(open_):
            a, b = left[open_], right[open_]
            (symbol_a, when_a, until_a), (symbol_b, when_b, until_b) = ends[:, a, i], starts[:, b, j]
            across = self.merge_order(symbol_a, symbol_b)
            # Of equal merges the leftmost comes first.
            first = when_a <= when_b
            crossed = np.where(first, across < until_a, across <= until_b) & (across < NEVER)
            apart[open_[crossed]] = False
            on = ~crossed & (np.minimum(when_a, when_b) < NEVER)
            open_, i, j = open_[on], (i + first)[on], (j + ~first)[on]
        return apart


@lru_cache(2)
def vocabulary(model: str) -> Vocabulary:
    return Vocabulary(model)


def packed(texts: np.ndarray, width: int) -> list[np.ndarray]:
    """The ``width`` bytes from each position on, as big-endian integers of eight bytes, first ones first."""
    padded = np.concatenate([texts, np.full(width + 8, BORDER, np.uint8)]).astype(np.uint64)
    eight = np.zeros(len(texts) + width, np.uint64)
    for i in range(8):
        eight = eight << np.uint64(8) | padded[i : i + len(eight)]
    return [eight[start : start + len(texts)] for start in range(0, width, 8)]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges in a row, each from its start on."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def piece_edges(buffer: np.ndarray, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Start and piece of every occurrence of every piece in the buffer.

    Suffixes are sorted by their first eight bytes. That finds all pieces of up
    to eight bytes; the few places that may hold a longer one are compared with it.
    """
    columns = packed(buffer, known.width)
    suffixes = np.argsort(columns[0])
    ordered = columns[0][suffixes]
    low, high = known.keys
    first, last = np.searchsorted(ordered, low[0], "left"), np.searchsorted(ordered, high[0], "right")
    counts = last - first
    starts, rows = suffixes[ranges(first, counts)], np.repeat(np.arange(len(counts)), counts)
    longer = np.flatnonzero(known.lengths[known.reachable[rows]] > 8)
    found = np.ones(len(rows), bool)
    for column, least, most in zip(columns[1:], low[1:], high[1:]):
        rest = column[starts[longer]]
        found[longer] &= (least[rows[longer]] <= rest) & (rest <= most[rows[longer]])
    return starts[found], known.reachable[rows[found]]


def encode_units(units: list[bytes], known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all units in a row, and how many each unit has."""
    sizes = np.array([len(unit) for unit in units])
    buffer = np.frombuffer(b"".join(unit + bytes([BORDER]) for unit in units), np.uint8)
    begins = np.cumsum(sizes + 1) - sizes - 1
    starts, pieces = piece_edges(buffer, known)
    # Characters that are no piece of their own are spelled out in bytes.
    heads = np.flatnonzero((buffer & 0xC0 != 0x80) & (buffer != BORDER))
    ends = np.append(heads[1:], len(buffer))
    ends -= buffer[ends - 1] == BORDER
    single = np.zeros(len(buffer) + 1, np.int64)
    np.maximum.at(single, starts, np.where(known.single[pieces], known.lengths[pieces], 0))
    unknown = single[heads] != ends - heads
    spelled = ranges(heads[unknown], (ends - heads)[unknown])
    starts, pieces = np.concatenate([starts, spelled]), np.concatenate([pieces, known.byte_ids[buffer[spelled]]])

    begin_of = np.repeat(begins, sizes + 1)
    ends = starts + known.lengths[pieces]
    place = ends - begin_of[starts]
    # Small integers are sorted in linear time.
    order = np.argsort(place.astype(np.uint16 if sizes.max(initial=0) < 2**16 else np.int64), kind="stable")
    starts, ends, pieces = starts[order], ends[order], pieces[order]
    cuts = np.searchsorted(place[order], np.arange(1, sizes.max(initial=0) + 2))
    incoming = np.full(len(buffer) + 1, -1, np.int64)
    for low, high in zip(cuts[:-1], cuts[1:]):
        start, piece = starts[low:high], pieces[low:high]
        before = incoming[start]
        fits = start == begin_of[start]
        check = np.flatnonzero(~fits & (before >= 0))
        fits[check] = known.stand_together(before[check], piece[check])
        incoming[ends[low:high][fits]] = piece[fits]

    at, unit, steps = begins + sizes, np.arange(len(units)), []
    while len(at):
        token = incoming[at]
        steps.append((unit, token))
        at = at - known.lengths[token]
        on = at > begins[unit]
        at, unit = at[on], unit[on]
    counts = np.zeros(len(units), np.int64)
    for owner, _ in steps:
        counts[owner] += 1
    tokens, last = np.zeros(counts.sum(), np.int32), np.cumsum(counts) - 1
    for step, (owner, token) in enumerate(steps):
        tokens[last[owner] - step] = token
    return tokens, counts


class Numbers(dict):
    """Numbers its keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def encode_texts(texts: Iterator[str | None], known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and how many each text has."""
    numbers = Numbers()
    held, lengths = [], []
    for text in texts:
        units = UNIT.findall(" " + text.replace(SPACE, " ")) if text else []
        held.append(np.array(list(map(numbers.__getitem__, units)), np.int32))
        lengths.append(len(units))
    encoded, counts, part, size = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [], 0
    for unit in numbers:
        part.append(unit.encode())
        size += len(part[-1])
        if size >= INDEX_BYTES:
            for own, result in zip((encoded, counts), encode_units(part, known)):
                own.append(result)
            part, size = [], 0
    if part:
        for own, result in zip((encoded, counts), encode_units(part, known)):
            own.append(result)
    tokens, count = np.concatenate(encoded), np.concatenate(counts)
    first = np.cumsum(count) - count
    found, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for start in range(0, len(held), 256):
        units = np.concatenate(held[start : start + 256])
        found.append(tokens[ranges(first[units], count[units])])
        total = np.append(0, np.cumsum(count[units]))
        sizes.append(np.diff(total[np.append(0, np.cumsum(lengths[start : start + 256]))]))
    return np.concatenate(found), np.concatenate(sizes)


def decoded(tokens: Column, model: str) -> Column:
    """The text of an array of token ids; null for null. It equals the encoded text unless that held the sign ``▁``."""

    @F.arrow_udf(T.StringType())
    def decode(rows: pa.Array) -> pa.Array:
        return decode_rows(rows, vocabulary(model))

    return decode(tokens)


def decode_rows(rows: pa.ListArray, known: Vocabulary) -> pa.Array:
    found = (None if row is None else known.letters[ranges(known.begins[row], known.lengths[row])] for row in arrays(rows))
    return pa.array([None if text is None else text[1:].tobytes().decode("utf-8", "replace") for text in found], pa.string())


def arrays(rows: pa.ListArray) -> Iterator[np.ndarray | None]:
    """The rows of a list array without nulls inside, as numpy arrays."""
    values, offsets = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
    for i, valid in enumerate(rows.is_valid().to_numpy(zero_copy_only=False)):
        yield values[offsets[i] : offsets[i + 1]] if valid else None


def encode_documents(docs: DataFrame, model: str, decode: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, ``tokens`` and ``n_tokens``; with ``decode`` also the text that the tokens stand for.

    The byte-pair model is in the file ``model``, which every executor reads by
    that path. The whole text is encoded. Null and empty texts have no tokens;
    repeated rows are all returned; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    kind = T.StructType([docs.schema["doc_id"]]).add("tokens", T.ArrayType(T.IntegerType())).add("n_tokens", T.LongType())
    kind = kind.add("decoded", T.StringType()) if decode else kind

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(model)
        for batch in text_slices(batches, TEXT_BYTES):
            tokens, counts = encode_texts((text.as_py() for text in batch.column("text")), known)
            rows = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(tokens, pa.int32()))
            columns = [batch.column("doc_id"), rows, pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, decode_rows(rows, known)] if decode else columns, kind.names)

    return docs.mapInArrow(encode, kind)
