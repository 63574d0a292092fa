"""Tests that Arrow batches sent to Python workers stay bounded regardless of partition size."""

import pytest

from gridframe.llm.texts import map_blocks, with_text_metrics

N_TEXTS, TEXT_BYTES = 4000, 5000


@pytest.fixture(params=[None, 2**20], ids=["by default", "by the session's own bound"])
def bounded_docs(request, spark):
    """Return a single-partition DataFrame of synthetic texts and the batch size limit in bytes."""
    session = spark.newSession()
    if request.param:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", request.param)
    docs_df = session.range(N_TEXTS, numPartitions=1).selectExpr(
        f"lpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )
    return docs_df, (request.param or 2**22) + 2 * TEXT_BYTES


def test_with_text_metrics_respects_batch_size_limit(bounded_docs):
    docs_df, byte_limit = bounded_docs

    def compute_sizes(texts):
        return {"size": texts.sizes, "held": [len(texts.data)] * len(texts)}

    metrics_df = with_text_metrics(
        docs_df, compute_sizes, "size bigint, held bigint", block_bytes=2**30
    )

    total_bytes, max_batch_bytes = metrics_df.selectExpr(
        "sum(size)", "max(held)"
    ).first()
    assert total_bytes == N_TEXTS * TEXT_BYTES
    assert max_batch_bytes <= byte_limit


def test_map_blocks_respects_batch_size_limit(bounded_docs):
    docs_df, byte_limit = bounded_docs

    def count_rows(batches):
        return ({"n": [len(batch)]} for batch in batches)

    total_rows, max_batch_rows = (
        map_blocks(docs_df, count_rows, "n bigint")
        .selectExpr("sum(n)", "max(n)")
        .first()
    )
    assert total_rows == N_TEXTS
    assert max_batch_rows * TEXT_BYTES <= byte_limit
