"""Each stage of the corpus pipeline on its own, and the whole of it."""

import os
from collections import defaultdict

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm import odd_documents
from tokenizers import Tokenizer

# The credential is made up for the test.
SECRET = "api_key = 'kq81ZZpL0werty77'"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with the pipeline's columns: odd rows, copies, shared passages and one credential."""
    data = odd_documents.rows()
    data += [(100, data[0][1] + "\n" + data[1][1] + "\n" + SECRET, None, None, None)]
    return odd_documents.table(spark, data).select("doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"),
                                                   F.length("text").cast("bigint").alias("n_chars")).cache()


def texts(df):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in df.collect())


def test_good_documents_pass_unchanged(spark, docs):
    kept = corpus_pipeline.keep_good_documents(spark, docs, "")
    assert kept.columns == corpus_pipeline.COLUMNS
    rows = texts(kept)
    assert set(rows) <= set(texts(docs)) and all(len(text.split()) >= 20 for *_, text in rows)
    ids = {r.doc_id for r in kept.collect()}
    assert 100 in ids and not ids & {60, 61, 62, 63}


def test_one_of_each_group_of_copies_stays(spark, docs):
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    ids = [r.doc_id for r in kept.collect()]
    # Text 4 has a copy (5), text 2 one without an id, row 3 is there twice and counts as one document.
    assert {2, 3, 4} <= set(ids) and 5 not in ids and None not in ids and ids.count(3) == 2
    assert len({r.text for r in kept.where("n_chars > 30").collect()}) == kept.where("n_chars > 30").select("doc_id").distinct().count()


def test_repeated_passages_go_and_documents_stay(spark, docs):
    cleaned = corpus_pipeline.remove_repeats(spark, docs, "")
    assert cleaned.columns == corpus_pipeline.COLUMNS and cleaned.count() == docs.count()
    before, after = ({r.doc_id: r for r in df.collect()} for df in (docs, cleaned))
    passage = before[9].text[:200]
    assert passage in before[7].text and passage not in after[7].text and passage not in after[9].text
    assert after[12].text == before[12].text and all(r.n_chars == len(r.text) for r in after.values())


def test_credentials_are_replaced(spark, docs):
    redacted = {r.doc_id: r.text for r in corpus_pipeline.redact(spark, docs, "").collect()}
    before = {r.doc_id: r.text or "" for r in docs.collect()}
    assert SECRET in before[100] and "kq81ZZpL0werty77" not in redacted[100]
    assert all(redacted[i] == text for i, text in before.items() if i != 100)


def test_packed_sequences_hold_the_cleaned_texts(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, scratch).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    cleaned = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        cleaned = stage(spark, cleaned, scratch)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Rows that share an id can't be told apart by it.
    expected = {r.doc_id: r.text for r in cleaned.where("doc_id != 3").collect()}
    for doc_id, text in expected.items():
        ids = [i for _, part in sorted(pieces[doc_id]) for i in part]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [1]
    assert set(pieces) - {3} == set(expected) and len(expected) > 20
