"""The whole pipeline on a small table with odd rows."""

import os
import tempfile

from tokenizers import Tokenizer

import corpus_pipeline
from heatwatch.llm.bpe import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _ranges string, _key long"


def _text(seed, n):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 5003}" for i in range(n))


def test_right_rows_reach_the_end(spark):
    """Made-up documents: copies, missing and shared ids, benchmark items, empty, short and very long texts."""
    items = [_text(500, 40), _text(501, 40)]
    passage = _text(600, 60)
    rows = [
        (1, _text(1, 80)), (2, _text(1, 80)), (1, _text(1, 80)),            # copies
        (5, _text(2, 80)), (5, _text(3, 80)), (5, _text(1, 80)),            # one id for several texts
        (None, _text(4, 80)), (None, _text(4, 80)), (None, _text(5, 90)),   # no id
        (None, _text(6, 60) + " " + items[0]), (7, _text(7, 60) + " " + items[1]), (7, _text(8, 80)),
        (8, None), (9, ""), (10, "too short"), (11, _text(9, 40000 // 8)),
        (12, _text(12, 80) + "\n" + passage), (13, passage + "\n" + _text(13, 80)),
    ]
    kept = [(1, _text(1, 80)), (5, _text(2, 80)), (5, _text(3, 80)), (None, _text(4, 80)), (None, _text(5, 90)),
            (7, _text(8, 80)), (11, _text(9, 40000 // 8)), (12, _text(12, 80)), (13, _text(13, 80))]
    folder = tempfile.mkdtemp(prefix="pipeline-")
    table = [(i, t, "en", "host", len(t or ""), "x", 3) for i, t in rows]
    spark.createDataFrame(table, SCHEMA).repartition(3).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    tokenizer = Tokenizer.from_file(default_tokenizer())
    got = [(r.doc_id, tokenizer.decode(r.token_ids)) for r in corpus_pipeline.run(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(kept, key=str)
