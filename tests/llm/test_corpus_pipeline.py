"""The stages together on a small corpus: what goes, what stays and what changes.

The addresses are made up for the test.
"""
import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    draw = random.Random(8)
    words = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("na", "so", "di", "fu", "ge", "ba")]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passage, copied = text(20), text(60)
    rows = [(i, text(40), "en") for i in range(20)]
    rows += [(20, copied, "en"), (21, copied, None), (22, copied.upper(), "en"), (23, "12 34", "en"), (24, None, "en"),
             (25, text(20) + " " + passage, "en"), (26, text(30) + " me@example.org", "en"), (27, text(40), None)]
    spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(out) == [*range(21), 26, 27]
    assert {r.lang for r in out.values()} == {"en"}
    assert out[26].text.endswith(" <email>") and out[26].n_chars == len(out[26].text)
    assert all(r.piece_ids and r.round_trip for r in out.values())
