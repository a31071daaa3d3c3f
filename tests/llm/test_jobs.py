"""The text jobs on a small data folder: digests, counts, held-out splits, and the chain from documents to sequences."""

import hashlib
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from telemetra.llm import decontamination, queries
from telemetra.workspace import read_table
from tests.llm.test_text_operators import ASSIGN, plain_counts, plain_personal


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r["doc_id"]: r["text"] for r in read_table(spark, small_dir, "documents").collect()}


def rows_by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_secrets_are_counted_and_digested(spark, small_dir, texts):
    got = rows_by_id(queries.scan_secrets(spark, small_dir))
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        names = ("assign", "access", "hex")
        assert [got[i][f"n_{n}"] for n in names] == [sum(k == n for _, k, _ in found) for n in range(3)]
        assert got[i]["base_sha256"] == digest((names[k], a, b) for a, k, b in sorted(found))


def test_personal_data_is_counted_and_digested(spark, small_dir, texts):
    got = rows_by_id(queries.find_personal_data(spark, small_dir))
    assert got.keys() == texts.keys()
    names = ("email", "ip", "card", "phone")
    for i, text in texts.items():
        found = plain_personal(text)
        assert [got[i][f"n_{n}"] for n in names] == [sum(k == n for _, k, _ in found) for n in range(4)]
        assert got[i]["base_sha256"] == digest((names[k], a, b) for a, k, b in found)


def test_quality_counts(spark, small_dir, texts):
    for i, r in rows_by_id(queries.judge_quality(spark, small_dir)).items():
        n, *rest, repeated = plain_counts(texts[i])
        assert [r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]] == [n, *rest, repeated]
        assert r["base_failed"] == (n < 10 or 100 * repeated > 20 * n) and not (r["base_failed"] and r["kept"])


def test_contamination_names_its_items(spark, small_dir, texts):
    def words(text):
        return [w.decode() for w in decontamination.words_of(text)]

    windows = {}
    for r in read_table(spark, small_dir, "benchmark").collect():
        item = words(r["text"])
        for k in range(max(1, len(item) - 9) if item else 0):
            windows.setdefault(tuple(item[k : k + 10]), set()).add(str(r["item_id"]))
    lengths = {len(w) for w in windows}
    for i, r in rows_by_id(queries.find_contamination(spark, small_dir)).items():
        own = words(texts[i])
        found = set().union(*[windows.get(tuple(own[k : k + n]), set()) for n in lengths for k in range(len(own) - n + 1)])
        assert (r["n_items"], r["items_sha256"]) == (len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest())
        assert r["contaminated"] == bool(found) == (r["n_hit"] > 0) and r["n_words"] == len(own)


def test_held_out_documents_and_scores(spark, small_dir, texts):
    languages, toxic = rows_by_id(queries.detect_language(spark, small_dir)), rows_by_id(queries.score_toxic_documents(spark, small_dir))
    known = {r["lang"] for r in read_table(spark, small_dir, "documents").select("lang").distinct().collect()} | {"und"}
    for i in texts:
        remainder = zlib.crc32(str(i).encode())
        assert languages[i]["held_out"] == (remainder % 5 == 0) and toxic[i]["held_out"] == (remainder % 4 == 2)
        assert languages[i]["lang_pred"] in known and 0 <= languages[i]["score"] <= 1
        assert toxic[i]["predicted"] == (toxic[i]["score"] >= 0.3)


def test_token_counts_cover_all_documents(spark, small_dir, texts):
    got = rows_by_id(queries.count_document_tokens(spark, small_dir))
    assert {i: r["n_chars"] for i, r in got.items()} == {i: len(t or "") for i, t in texts.items()}
    assert all((r["n_tokens"] > 0) == bool(texts[i]) for i, r in got.items())


def test_pipeline_keeps_columns_and_packs_what_every_stage_kept(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[1] < sizes[0] and sizes[-1] == sizes[-2] > 0
    assert docs.filter(F.col("text").rlike(r"[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]")).count() == 0
    assert docs.filter(F.char_length("text") != F.col("n_chars")).count() == 0
    packed = corpus_pipeline.run(spark, small_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {r["doc_id"] for r in docs.select("doc_id").collect()}
