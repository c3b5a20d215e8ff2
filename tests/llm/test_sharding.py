import zlib

import numpy as np
import pytest

from corpus_rows import ODD, prose, table
from hirelens.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 65, 1000, 4097])
def test_permutation_and_its_inverse(n):
    numbers = np.arange(n)
    out = sharding.permute(numbers, n, seed=3)
    assert sorted(out) == numbers.tolist()
    assert (sharding.permute(out, n, 3, inverse=True) == numbers).all()
    if n >= 64:
        assert (out != sharding.permute(numbers, n, seed=4)).mean() > 0.9
        assert abs(np.corrcoef(numbers, out)[0, 1]) < 0.3


def test_shards_are_even_and_computable(spark):
    rows = ODD + [(100 + i, prose(i, 3), "en") for i in range(400)]
    got = sharding.shard_documents(table(spark, rows), shards=7, seed=2).toPandas()
    assert len(got) == len(rows) and set(got["row_number"]) == set(range(len(rows)))
    sizes = got.groupby("shard").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    for r in got.head(40).itertuples():
        assert sharding.locate(r.row_number, len(rows), 7, 2) == (r.shard, r.slot)
        assert sharding.row_at(r.shard, r.slot, len(rows), 7, 2) == r.row_number
    texts = {i: (t or "").encode() for i, t, _ in rows}
    known = got[got["doc_id"].notna()]
    assert all(r.size == len(texts[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in known[["doc_id", "size", "text_crc32"]].itertuples(index=False))


def test_order_does_not_depend_on_partitions(spark):
    docs = table(spark, [(i, prose(i, 2), "en") for i in range(300)])
    place = lambda d: {(r["doc_id"], r["shard"], r["slot"]) for r in sharding.shard_documents(d).collect()}
    assert place(docs.repartition(5)) == place(docs.coalesce(1))


def test_empty_table(spark):
    assert sharding.shard_documents(table(spark, [])).count() == 0
