import pyarrow as pa
import pytest

from tapeworks.llm.shards import ShardedCorpus, compute_shard_size
from tests.llm.corpus import documents


@pytest.mark.parametrize("corpus_bytes", [10**9, 10**11, 10**12, 10**14])
def test_cross_shard_row_count_grows_at_most_linearly_with_corpus_size(corpus_bytes):
    n_shards = corpus_bytes // compute_shard_size(corpus_bytes) + 1
    assert n_shards**2 < corpus_bytes / 600


def test_shard_size_is_bounded():
    assert [compute_shard_size(size) // 2**20 for size in (0, 10**18)] == [8, 256]


def test_duplicate_and_null_ids_do_not_skew_shards(spark):
    rows = [(doc_id, f"text {i}") for i in range(800) for doc_id in (None, 7)]
    shard_sizes = (
        ShardedCorpus(documents(spark, rows))
        .finish(lambda docs: pa.table({"rows": [len(docs)]}), "rows long")
        .collect()
    )
    assert sum(size.rows for size in shard_sizes) == len(rows)
    assert max(size.rows for size in shard_sizes) < len(rows) / 6
