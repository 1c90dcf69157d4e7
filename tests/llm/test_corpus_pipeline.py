"""The stages from documents to tokens on a few made-up texts; the credential is made up, too."""

import random

import corpus_pipeline


def test_each_stage_keeps_clean_documents_and_drops_its_own(spark, tmp_path):
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choice("abcdefghijklmnop") for _ in range(6))
    plain, copied, item = ([word() for _ in range(80)] for _ in range(3))
    texts = {1: plain, 2: copied, 3: [*copied[:79], "other"], 4: [*item, word()], 5: ["again", "and"] * 60, 6: [*(word() for _ in range(70)), "password: hunter2secret"]}
    kind = "doc_id bigint, text string, lang string, source string, n_chars bigint, doc int"
    docs = spark.createDataFrame([(k, t := " ".join(v), "en", "web", len(t), 0) for k, v in texts.items()], kind)
    spark.createDataFrame([(9, " ".join(item))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "doc"]
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 4, 6], [1, 2, 4, 6], [1, 2, 6], [1, 2, 6]]
    masked = {r.doc_id: r for r in docs.collect()}
    assert masked[6].text.endswith(" [secret]") and masked[6].n_chars == len(masked[6].text) and masked[1].text == " ".join(plain)
    tokens = corpus_pipeline.STAGES[4][1](spark, docs, str(tmp_path)).collect()
    assert all(r.n_tokens == len(r.ids) > 70 and r.ids[-1] == 2 for r in tokens) and len(tokens) == 3
