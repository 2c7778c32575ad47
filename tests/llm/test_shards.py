"""Shards: every row once, even counts, and the same mixture everywhere."""

import tempfile
import zlib
from collections import Counter, defaultdict

from creditstress.llm.jobs import sharded_documents
from creditstress.llm.shards import read_shards, write_shards

SCHEMA = "doc_id long, text string, source string, shard string"


def sharded(spark, rows, shards, **options):
    docs = spark.createDataFrame([(*row, "own") for row in rows], SCHEMA).repartition(5)
    return read_shards(docs, write_shards(docs, shards, **options)).collect()


def test_every_shard_has_the_mixture_of_the_whole(spark):
    rows = [(i, f"text {i}", "hot" if i % 2 else f"s{i % 12}") for i in range(3000)] + [(3000 + i, "one", f"tiny{i}") for i in range(40)]
    found = sharded(spark, rows, 7)
    assert sorted((r.doc_id, r.text, r.source, r.shard_input) for r in found) == sorted((*row, "own") for row in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, total in Counter(row[2] for row in rows).items():
        held = Counter(r.shard for r in found if r.source == source)
        assert all(abs(held[shard] - total / 7) <= 6 for shard in range(7)), source
    tiny = Counter(r.shard for r in found if r.source.startswith("tiny"))
    assert len(tiny) == 7, "sources of one row are spread too"


def test_repeated_rows_nulls_and_seeds(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "b", "x"), (None, None, None), (None, "", None), (2, "long " * 30_000, "x")]
    found = sharded(spark, rows, 4)
    assert Counter((r.doc_id, r.text, r.source) for r in found) == Counter(rows)
    assert sorted(Counter(r.shard for r in found).values()) == [1, 1, 2, 2]
    again = sharded(spark, rows, 4)
    other = sharded(spark, [(i, "t", "s") for i in range(200)], 4, seed=1)
    one = sharded(spark, [(i, "t", "s") for i in range(200)], 4, seed=2)
    order = lambda found: sorted((r.shard, r.slot, str(r.doc_id), str(r.text)) for r in found)
    assert order(found) == order(again) and order(one) != order(other)


def test_no_rows(spark):
    assert sharded(spark, [], 4) == []


def test_listed_shards_describe_every_document(spark):
    """The job's columns against plain Python, for odd texts and for an empty table."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = {1: "plain", 2: "\u00e4\u4e16\U0001f600", 3: "", 4: None, 5: "plain", 6: "long " * 30_000}
    docs = spark.createDataFrame([(i, text, "s") for i, text in texts.items()], "doc_id long, text string, source string")
    for name, rows in (("some", docs), ("none", docs.limit(0))):
        rows.write.parquet(f"{root}/{name}/documents.parquet")
    found = sharded_documents(spark, root + "/some").collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {
        i: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for i, text in texts.items()
    }
    assert {(r.law, r.slot, r.grown_shard) for r in found} == {("rows", 0, None)} and len({r.shard for r in found}) == len(texts)
    assert sharded_documents(spark, root + "/none").collect() == []
