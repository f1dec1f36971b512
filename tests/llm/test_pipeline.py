"""Stages of the corpus pipeline on small documents with odd rows and column names that the operators use themselves."""

import corpus_pipeline
from botsieve.session import scratch_dir

PASSAGE = " ".join(f"shared{k}" for k in range(60))
STORY = " ".join(f"tale{k}" for k in range(200))
# Texts made up for the test; the credential in them is invented.
TEXTS = [None, "", "a clean and friendly text", f"first\n{PASSAGE}", f"second\n{PASSAGE}", PASSAGE, STORY, STORY + " end",
         "the login is password = abcdefgh12345678 there", *(f"you are such a wretched fool{'!' * k} really" for k in range(3))]
CLASHING = ["spans", "base_spans", "n_removed", "_removed", "_toxicity", "ids", "sequence_id"]


def documents(spark):
    rows = [(k, t, *(f"{c} {k}" for c in CLASHING)) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHING))


def kept(frame):
    """Texts by doc_id, after a check that the other columns are as they were."""
    rows = frame.collect()
    assert all(r[c] == f"{c} {r['doc_id']}" for r in rows for c in CLASHING)
    return {r["doc_id"]: r["text"] for r in rows}


def test_each_stage_changes_what_it_should(spark):
    docs = documents(spark)
    assert kept(corpus_pipeline.drop_shared_passages(spark, docs, "")) == {
        k: t for k, t in enumerate(TEXTS) if k != 5} | {4: "second"}
    assert set(kept(corpus_pipeline.keep_one_near_copy(spark, docs, ""))) == set(range(len(TEXTS))) - {4, 5, 7}
    redacted = kept(corpus_pipeline.redact_secrets(spark, docs, ""))
    assert redacted == dict(enumerate(TEXTS)) | {8: "the login is [secret] there"}


def test_toxic_documents_go_and_empty_tables_pass(spark):
    folder = scratch_dir(spark, "tables")
    examples = [(100 + k, f"hello {chr(97 + k % 26)}{chr(97 + k // 26)} {'wretched' if k % 2 else 'lovely'} person", k % 2) for k in range(200)]
    spark.createDataFrame([(k, toxic) for k, _, toxic in examples], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    learned = spark.createDataFrame([(k, t, *[None] * len(CLASHING)) for k, t, _ in examples], documents(spark).schema)
    found = corpus_pipeline.screen_toxicity(spark, documents(spark).union(learned), folder)
    assert {r["doc_id"] for r in found.filter("doc_id < 100").collect()} == set(range(len(TEXTS) - 3))
    documents(spark).filter("false").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
