"""Near-duplicate documents by order MinHash.

A document's five-word shingles are labelled with their occurrence numbers and
hashed under many seeds. Per seed, the smallest few, kept in the order in which
they stand in the text, make one sketch. Two texts share a sketch only if they
hold the same shingles in the same order, so common sketches speak for a small
edit distance rather than a similar vocabulary. Candidates that share a sketch
are aligned word by word in a band, and those that are similar enough are linked.

Many texts may share a sketch. All are first compared with two of them, which
links most copies. Of the pairs that this leaves in different classes, those with
a rare word in common are compared too; the others can't be similar enough. Each class
is compared with its likeliest partner first: a link merges the two, and other
candidates between them needn't be compared at all.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditstress.llm.common import many, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketches per text, and shingles in each.
SKETCHES, SKETCH_SHINGLES = 32, 2
#: Hash values that a task holds at once while it sketches a very long text.
BLOCK = 4_000_000
#: Words are counted by hash in so many places, whatever the size of the vocabulary.
COUNTED = 1 << 16
#: Places for the parities of a text's words: few go with each of its rare words, many with each pair of texts.
PARITIES, FINE_PARITIES = 256, 4096
MARKS = (
    T.StructType().add("rare", T.ArrayType(T.LongType())).add("size", T.IntegerType())
    .add("parity", T.ArrayType(T.LongType())).add("fine", T.ArrayType(T.LongType()))
)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(words: Sequence[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def told_apart(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` with repeats told apart by their occurrence number; the first of each stays."""
    order = np.argsort(hashes, kind="stable")
    first = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
    if first.all():
        return hashes
    at = np.arange(len(hashes))
    occurrence = np.empty(len(hashes), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return np.where(occurrence > 0, mixed(hashes + occurrence), hashes)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of every shingle in text order, equal shingles told apart by their occurrence number."""
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    hashes = np.zeros(count, np.uint64)
    for i in range(width):
        hashes = mixed(hashes + words[i : i + count])
    return told_apart(hashes)


def sketches(words: np.ndarray, count: int = SKETCHES, shingles: int = SKETCH_SHINGLES) -> np.ndarray:
    """The order sketches of a text, given the hashes of its words; none for a text without words."""
    if not len(words):
        return np.zeros(0, np.int64)
    hashes = shingle_hashes(words)
    found = []
    factors = mixed(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    step = max(1, BLOCK // len(hashes))
    for start in range(0, count, step):
        ranks = hashes * factors[start : start + step, None]
        ranks ^= ranks >> np.uint64(29)
        rows = np.arange(len(ranks))
        smallest = []
        for _ in range(min(shingles, len(hashes))):
            smallest.append(ranks.argmin(axis=1))
            ranks[rows, smallest[-1]] = np.iinfo(np.uint64).max
        sketch = factors[start : start + step].copy()
        for place in np.sort(np.array(smallest), axis=0):
            sketch = mixed(sketch + hashes[place])
        found.append(sketch)
    return np.concatenate(found).view(np.int64)


@F.pandas_udf(T.ArrayType(T.LongType()))
def text_sketches(texts: pd.Series) -> pd.Series:
    # One text at a time: the words of a whole batch as Python strings would take many times its size.
    return texts.map(lambda text: sketches(word_hashes((text or "").split())))


def banded_distance(longer: Sequence, shorter: Sequence, band: int) -> int | None:
    """Edit distance of two sequences if it is at most ``band``, else None.

    Only cells within ``band`` of the diagonal are computed. A row of them is
    held as two integers whose bits tell where the distance grows or falls from
    one cell to the next, so a row takes a few operations on whole integers.
    """
    if len(longer) - len(shorter) > band:
        return None
    places = defaultdict(list)
    for i, word in enumerate(longer):
        places[word].append(i)
    frequent = {}
    for word, at in places.items():
        if len(at) > 16 + math.isqrt(len(longer)):
            bits = np.zeros(len(longer), np.uint8)
            bits[at] = 1
            frequent[word] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    width = 2 * band + 1
    mask = (1 << width) - 1
    # Bit k of row j stands for position j + k - band of the longer sequence. Before its start nothing grows.
    grows, falls = mask >> band << band, 0
    distance = 0
    for j, word in enumerate(shorter):
        low = j - band
        if word in frequent:
            equal = (frequent[word] >> low if low >= 0 else frequent[word] << -low) & mask
        else:
            equal = 0
            at = places.get(word, ())
            for i in at[bisect_left(at, low) :] if at else ():
                if i - low >= width:
                    break
                equal |= 1 << i - low
        carried = equal | falls
        same = ((((equal & grows) + grows) ^ grows) | carried) & mask
        right_grows = falls | (mask & ~(same | grows))
        right_falls = same & grows
        distance += not same >> band & 1
        # The next row's window starts one position later.
        down = same >> 1
        grows = right_falls | (mask & ~(down | right_grows))
        falls = down & right_grows
    for k in range(len(longer) - len(shorter)):
        bit = band + k
        distance += (grows >> bit & 1) - (falls >> bit & 1)
    return distance if distance <= band else None


def alike(one: Sequence, other: Sequence, similarity: float = SIMILARITY) -> bool:
    """Whether the edit distance is at most a share of ``1 - similarity`` of the longer sequence."""
    longer, shorter = (one, other) if len(one) >= len(other) else (other, one)
    most = math.floor((1 - similarity) * len(longer) + 1e-9)
    start, end = 0, 0
    while start < len(shorter) and longer[start] == shorter[start]:
        start += 1
    while end < len(shorter) - start and longer[-1 - end] == shorter[-1 - end]:
        end += 1
    longer, shorter = longer[start : len(longer) - end], shorter[start : len(shorter) - end]
    # Words of the longer text that the other lacks must each be edited.
    if (Counter(longer) - Counter(shorter)).total() > most:
        return False
    band = min(most, max(16, len(longer) - len(shorter)))
    while banded_distance(longer, shorter, band) is None:
        if band == most:
            return False
        band = min(most, 4 * band)
    return True


@F.pandas_udf(T.BooleanType())
def texts_alike(one: pd.Series, other: pd.Series, similarity: pd.Series) -> pd.Series:
    return pd.Series([alike(a.split(), b.split(), s) for a, b, s in zip(one, other, similarity)], dtype=bool)


def shared_sketches(sketched: DataFrame) -> DataFrame:
    """A row for each sketch of a text that others have too, with the ``first`` and ``last`` text_id that have it."""
    held = sketched.select("text_id", F.explode("sketches").alias("sketch"))
    ends = held.groupBy("sketch").agg(F.min("text_id").alias("first"), F.max("text_id").alias("last")).where("first < last")
    # Stored first, so that the join is one of its own and Spark can split a sketch that many texts share.
    return held.join(stored(ends, "sketch-ends"), "sketch")


def end_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b), a > b, of each text with the first and the last one that share a sketch with it, and ``weight``: how often they do."""
    ended = shared.select("text_id", F.explode(F.array("first", "last")).alias("end")).where("text_id != end")
    pairs = ended.select(F.greatest("text_id", "end").alias("a"), F.least("text_id", "end").alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight"))


def rare_words(words: np.ndarray, counts: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """The rarest words of a text, given the hashes of its words: one more than an alignment may lose.

    Two texts that are similar enough share all but so many words of the longer
    one. Then the rarest word they share is among these of both, whatever ``counts`` says.
    """
    tokens = told_apart(words)
    order = np.lexsort((tokens, counts[tokens % np.uint64(len(counts))]))
    return tokens[order[: math.floor((1 - similarity) * len(words) + 1e-9) + 1]].view(np.int64)


def word_parity(words: np.ndarray, places: int = PARITIES) -> np.ndarray:
    """Whether the number of a text's words in each of ``places`` is odd, 64 places in an integer; repeats of a word have places of their own."""
    odd = np.bincount((told_apart(words) % np.uint64(places)).astype(np.int64), minlength=places).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def spare_edits(size: Column, other_size: Column, parity: Column, other_parity: Column, places: int, similarity: float) -> Column:
    """How many more parities two similar texts could differ in; below zero for texts that can't be similar enough.

    A replaced word changes two parities at most, an inserted or deleted one a
    single parity. At least as many are inserted or deleted as the sizes differ by.
    """
    longer = F.greatest(size, other_size)
    changed = sum(F.bit_count(parity[i].bitwiseXOR(other_parity[i])) for i in range(places // 64))
    return 2 * F.floor((1 - similarity) * longer + 1e-9) - (longer - F.least(size, other_size)) - changed


def word_counts(texts: DataFrame) -> np.ndarray:
    """How many texts have a word whose hash falls in each of ``COUNTED`` places; repeats of a word have places of their own."""

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def places(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.unique(told_apart(word_hashes(text.split())) % np.uint64(COUNTED)).astype(np.int64))

    counts = np.zeros(COUNTED, np.int64)
    for place, count in texts.select(F.explode(places("text")).alias("place")).groupBy("place").count().collect():
        counts[place] = count
    return counts


def remaining_pairs(shared: DataFrame, texts: DataFrame, classes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b), a > b, in different classes that may be similar enough; the greater ``weight``, the likelier they are.

    Texts are taken that share a sketch with another class. The first and last
    text of each sketch are left out: they have been compared with all others.
    """

    def mixed_only(rows: DataFrame, key: str) -> DataFrame:
        """Rows whose key occurs in several classes."""
        several = rows.groupBy(key).agg(F.min("class_id").alias("least"), F.max("class_id").alias("most")).where("least < most")
        return rows.join(stored(several.select(key), "mixed-keys"), key)

    inner = shared.where("first < text_id and text_id < last").select("sketch", "text_id")
    inner = inner.join(many(classes), "text_id", "left").withColumn("class_id", F.coalesce("class_id", "text_id"))
    inner = stored(mixed_only(stored(inner, "inner-texts"), "sketch"), "mixed-sketches")
    used = stored(texts.join(many(inner.select("text_id").distinct()), "text_id").dropDuplicates(["text_id"]), "mixed-texts")
    counts = word_counts(used)

    @F.pandas_udf(MARKS)
    def marks(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            words = word_hashes(text.split())
            found.append((rare_words(words, counts, similarity), len(words), word_parity(words), word_parity(words, FINE_PARITIES)))
        return pd.DataFrame(found, columns=MARKS.names)

    words = stored(used.select("text_id", marks("text").alias("marks")).select("text_id", "marks.*"), "rare-words")
    keyed = inner.select("text_id", "class_id").distinct().join(many(words.drop("fine")), "text_id")
    keyed = keyed.select("text_id", "class_id", "size", "parity", F.posexplode("rare").alias("rank", "key"))
    keyed = stored(mixed_only(keyed, "key"), "common-words")
    # The largest class of a key is compared with the others only, so copies that are linked already form no pairs.
    largest = keyed.groupBy("key", "class_id").count().groupBy("key").agg(F.max_by("class_id", "count").alias("largest"))
    others = keyed.join(many(largest), "key").where("class_id != largest").select(
        "key", *(F.col(name).alias(f"other_{name}") for name in ("text_id", "class_id", "size", "parity", "rank")),
    )
    longer, shorter = F.greatest("size", "other_size"), F.least("size", "other_size")
    edits = F.floor((1 - similarity) * longer + 1e-9)
    # The words before the first common one are all edited, and the shorter text has fewer to lose.
    lost = F.when(F.col("size") <= F.col("other_size"), F.col("rank")).otherwise(F.col("other_rank"))
    possible = (F.col("class_id") != F.col("other_class_id")) & (lost <= edits - (longer - shorter))
    possible &= spare_edits(*map(F.col, ("size", "other_size", "parity", "other_parity")), PARITIES, similarity) >= 0
    pairs = keyed.join(stored(others, "other-classes"), "key").where(possible)
    pairs = pairs.select(F.greatest("text_id", "other_text_id").alias("a"), F.least("text_id", "other_text_id").alias("b")).distinct()
    for side in "ab":
        own = words.select(F.col("text_id").alias(side), F.col("size").alias(f"size_{side}"), F.col("fine").alias(f"fine_{side}"))
        pairs = pairs.join(many(own), side)
    weight = spare_edits(*map(F.col, ("size_a", "size_b", "fine_a", "fine_b")), FINE_PARITIES, similarity)
    return pairs.select("a", "b", weight.alias("weight")).where("weight >= 0")


def linked(pairs: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) of ``text_id`` whose texts are similar enough."""
    pairs = stored(pairs, "candidates")
    used = pairs.select(F.explode(F.array("a", "b")).alias("text_id")).distinct()
    compared = stored(texts.join(many(used), "text_id").dropDuplicates(["text_id"]), "compared-texts")
    sides = [compared.select(F.col("text_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").where(texts_alike("text_a", "text_b", F.lit(similarity))).select("a", "b")


def classes_of(links: DataFrame) -> DataFrame:
    """The smallest id connected to each linked id: columns ``text_id`` and ``class_id``.

    Links (a, b), a > b, are moved towards the smallest neighbour, from both of
    their ends in turn, until each id hangs on the smallest of its class. Every
    step is a grouped minimum and a join, so a hub with many links is no hot spot.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def spread(df: DataFrame) -> DataFrame:
        """Rows dealt out anew, so that a join by their key stands alone and Spark can split its largest keys."""
        return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    links, before = stored(links.select("a", "b"), "links"), None
    while before != (now := state(links)):
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        outer = both.join(spread(least), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("least"))
        inner = outer.join(spread(least), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).where("a != b")
        links = stored(inner.distinct(), "links")
    return links.select(F.col("a").alias("text_id"), F.col("b").alias("class_id"))


def merged_classes(candidates: DataFrame, classes: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The ``classes`` (text_id, class_id) after all ``candidates`` (a, b, weight) have been compared that aren't in one class anyway."""
    for likeliest in (True, False):
        for side in "ab":
            own = classes.select(F.col("text_id").alias(side), F.col("class_id").alias(f"class_{side}"))
            candidates = candidates.drop(f"class_{side}").join(many(own), side, "left").withColumn(f"class_{side}", F.coalesce(f"class_{side}", side))
        candidates = stored(candidates.where("class_a != class_b"), "open-candidates")
        chosen = candidates.select("a", "b")
        if likeliest:
            partners = candidates.select(F.explode(F.array("class_a", "class_b")).alias("class"), F.struct("weight", "a", "b").alias("pair"))
            chosen = stored(partners.groupBy("class").agg(F.max("pair").alias("pair")).select("pair.a", "pair.b").distinct(), "likeliest")
            candidates = candidates.join(many(chosen), ["a", "b"], "left_anti")
        classes = stored(classes_of(classes.toDF("a", "b").union(linked(chosen, texts, similarity))), "classes")
    return classes


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates of every row of ``docs`` (doc_id, text): columns doc_id and class_id.

    ``class_id`` is the smallest doc_id of the class; a document without copies
    is its own class. Equal texts are one class, null and empty texts too. Two
    texts are linked if a word-by-word alignment keeps ``similarity`` of the
    longer one, and classes follow links. Repeated rows are all returned; an
    empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digests = texts.select("doc_id", F.unhex(F.md5("text")).alias("digest"))
    repeated = digests.groupBy("digest").agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("times")).where("times > 1")
    first = stored(repeated.select("digest", "text_id"), "repeated-texts")
    members = stored(digests.join(first, "digest", "left").select("doc_id", F.coalesce("text_id", "doc_id").alias("text_id")), "equal-texts")
    distinct = members.where("doc_id = text_id").select("text_id").distinct()
    sketched = stored(texts.select(F.col("doc_id").alias("text_id"), text_sketches("text").alias("sketches")).join(distinct, "text_id"), "sketches")
    shared = stored(shared_sketches(sketched), "shared-sketches")
    by_id = texts.withColumnRenamed("doc_id", "text_id")
    none = shared.select("text_id", F.col("text_id").alias("class_id")).limit(0)
    classes = merged_classes(end_pairs(shared), none, by_id, similarity)
    classes = merged_classes(remaining_pairs(shared, by_id, classes, similarity), classes, by_id, similarity)
    return members.join(classes, "text_id", "left").select("doc_id", F.coalesce("class_id", "text_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates, with all its columns.

    The row with the smallest doc_id stays; of rows that share it, or of a class
    without ids, one of them. So repeats of a row go. Rows that share an id
    but not their text are told apart.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    texts = numbered.select(F.col("_row").alias("doc_id"), "text")
    classes = near_duplicate_classes(texts, similarity).withColumnsRenamed({"doc_id": "_row", "class_id": "_class"})
    ranked = numbered.select("_row", F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row").alias("_order"))
    kept = ranked.join(many(classes), "_row").groupBy("_class").agg(F.min("_order").alias("_first")).select("_first._row")
    return numbered.join(many(stored(kept, "kept-documents")), "_row", "left_semi").select(docs.columns)
