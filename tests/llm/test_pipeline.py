"""The corpus pipeline on a small table of made-up documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.samples import ODD_TEXTS, prose


def test_stages_keep_clean_documents_and_act_on_the_others(spark, tmp_path):
    insult = " grumbela wurzti"
    texts = {i: prose(i, 80) + (insult if i % 4 == 0 else "") for i in range(60)}
    texts |= {100: prose(1, 80), 101: prose(2, 80) + " " + prose(7000, 40), 102: prose(900, 80) + " write to a.b@example.com"}
    texts |= {200 + i: t for i, t in enumerate(ODD_TEXTS)}
    rows = [(k, t, "en", "src", len(t or ""), "extra") for k, t in texts.items()] * 2 + [(None, prose(901, 80), None, None, None, None)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, score string"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(7000, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    done = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = [r.doc_id for r in done if r.doc_id is None or r.doc_id < 200]
    clean = {i for i in range(60) if i % 4} - {1} | {102, None}
    assert set(kept) - {1, 100} == clean and len(kept) == len(clean) + 1
    masked = next(r for r in done if r.doc_id == 102)
    assert masked.text.endswith("write to [email]") and masked.n_chars == len(masked.text) and masked.ids[-1] == 2
    assert all(r.score == "extra" for r in done if r.doc_id is not None)
