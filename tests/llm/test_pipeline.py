"""All stages of the corpus pipeline on made-up documents, each with a reason to go or to stay."""

import random

import pytest

import corpus_pipeline
from editpulse.llm import token_counts


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(5)

    def text(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))

    passage, copied = text(30), text(200)
    texts = [text(150) for _ in range(40)]
    texts += [copied, copied, copied.replace(" ", "  "), copied + " tail"]  # 40 to 43: one group
    texts += [f"{text(60)} {passage} {text(60)}", text(10), "so it goes " * 80, None, ""]  # 44 to 48: leak, short, repetitive, no text
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_works_on_what_the_one_before_kept(spark, tables):
    docs = corpus_pipeline.queries.read(spark, tables, "documents")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "pipeline-test")
        assert sorted(docs.columns) == sorted(columns)
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[0] == set(range(45))
    assert kept[1] == set(range(41)) | {44}
    assert kept[2] == set(range(41))
    assert kept[3] <= kept[2] and len(kept[3]) > 15


def test_the_result_describes_every_written_document(spark, tables):
    written = corpus_pipeline.run(spark, tables).orderBy("start").collect()
    docs = corpus_pipeline.queries.read(spark, tables, "documents")
    tokens = {r.doc_id: r.n_tokens + 1 for r in token_counts.with_token_counts(docs, corpus_pipeline.queries.tokenizer_file()).collect()}
    assert all(r.n_tokens == tokens[r.doc_id] for r in written)
    assert [r.start for r in written] == [sum(x.n_tokens for x in written[:i]) for i in range(len(written))]
    assert {r.doc_id for r in written} <= set(range(41)) and len(written) > 15
