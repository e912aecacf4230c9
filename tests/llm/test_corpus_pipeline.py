from __future__ import annotations

import random

import corpus_pipeline
from rillflow.llm import bpe_words

WORDS = "river mill stone people market garden winter summer letter window morning evening story road bridge".split()
LINKS = "the a of in near over under with from and then while before after".split()


def prose(draw, n=80):
    return " ".join(w for _ in range(n // 2) for w in (draw.choice(LINKS), draw.choice(WORDS))) + "."


def test_each_stage_takes_out_its_rows(spark, scratch_dir):
    draw = random.Random(11)
    good = [(i, prose(draw)) for i in range(120)]
    item = prose(draw, 40)
    key = "0123456789abcdef01234567"  # a credential made up for this test
    odd = [
        (200, good[3][1]),  # a copy
        (201, "".join(draw.choices("#@~^QXZJ0123456789", k=900))),  # junk
        (202, f"{prose(draw)} {item} {prose(draw)}"),  # a test item
        (203, f"{prose(draw)} token={key} {prose(draw)}"),
        (204, None),
        (205, ""),
    ]
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in good + odd]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch_dir}/documents.parquet"
    )
    labels = [(i, 1, 0) for i in range(100)] + [(202, 1, 0), (203, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    encoded = corpus_pipeline.run(spark, scratch_dir)
    texts = {r.doc_id: r.text for r in bpe_words.decode(encoded, bpe_words.tokenizer_definition()).collect()}
    assert not {200, 201, 202, 204, 205} & texts.keys()
    assert key not in texts[203] and "[REDACTED]" in texts[203]
    # One trusted document may lie beyond the threshold's quantile.
    clean = {i: t for i, t in good if i in texts}
    assert len(clean) >= 117 and all(texts[i] == t for i, t in clean.items())


def test_stages_keep_the_columns_of_documents(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch_dir).columns == docs.columns
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
