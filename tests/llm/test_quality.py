"""The quality network: accuracy on held-out labels and odd rows."""

import os

import numpy as np
import pyarrow as pa

from flowscope.llm.quality import BLOCK, WIDTH, blocks_of, fit_network, score_quality, score_texts, scored_documents
from flowscope.llm.arrays import text_buffers


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = scored_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter(
        "held_out").groupBy("quality", "predicted").count().collect()
    count = {(r.quality, r.predicted): r["count"] for r in rows}
    for quality in (0, 1):
        assert count[quality, quality] > 0.9 * sum(v for k, v in count.items() if k[0] == quality)


def test_blocks_cover_whole_texts():
    texts = pa.array(["", "abc", "x" * BLOCK, "y" * (BLOCK + 1), None])
    blocks, borders = blocks_of(*text_buffers(texts))
    assert list(np.diff(borders)) == [1, 1, 1, 2, 1]
    assert (blocks[:, :BLOCK] > 0).sum() == 3 + BLOCK + BLOCK + 1 and blocks.shape[1] == BLOCK + WIDTH - 1


def test_odd_rows_and_single_label(spark):
    network = fit_network(["a", "b"], np.ones(2, np.float32))
    docs = spark.createDataFrame([(1, None, 0.5), (None, "", 0.1), (2, "text " * 9000, None)], "doc_id long, text string, score double")
    scores = [r.score for r in score_quality(docs, network).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)
    assert score_quality(docs.limit(0), network).count() == 0
    mixed = fit_network(["good words here " * 9, "###!!!" * 30] * 200, np.array([1, 0] * 200, np.float32))
    good, bad = score_texts(mixed, pa.array(["words good here " * 5, "!!###!" * 50]))
    assert good > 0.7 > bad
