"""The jobs over whole tables and the corpus pipeline, on small tables with odd rows, against plain versions."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from test_near_duplicate_groups import plain_groups
from test_trie_and_search import plain_search

import corpus_pipeline
from revlens.llm import bpe, credentials, jobs

ENGLISH = "the house and garden were open to this street of old trees near river with small boats".split()
GERMAN = "das haus und der garten waren nicht offen für die alte straße am fluss mit booten".split()
TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint, component_id string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}
JOBS = [
    jobs.encode_documents, jobs.nearest_embeddings, jobs.archive_pages, jobs.mix_documents, jobs.group_similar_documents,
    jobs.identify_languages, jobs.find_document_credentials, jobs.rate_documents, jobs.pseudonymise_documents,
    jobs.score_document_quality, jobs.keep_first_of_near_duplicates, jobs.search_documents, corpus_pipeline.run,
]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def held_out(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 3 == 1


def ordered(rows):
    return sorted((tuple(row) for row in rows), key=repr)


@pytest.fixture(scope="module")
def rows():
    """The rows of each table; all texts, addresses and credentials are made up for the test."""
    rng = random.Random(21)
    docs = [(i, " ".join(rng.choices(ENGLISH if i % 2 else GERMAN, k=60)), "en" if i % 2 else "de", "abc"[i % 3]) for i in range(1, 241)]
    docs += [
        docs[1], (300, docs[4][1], None, "a"), (301, docs[4][1] + " end", "en", None), (302, None, None, None), (303, "", "en", "b"),
        (304, " \n\t", None, "b"), (305, "12 ½ !", "en", "c"), (306, " ".join(rng.choices(ENGLISH, k=40_000)), "en", "a"),
        (307, "the password = abcdefgh99 and ann@mail.example were open", "en", "a"), (None, "boats and trees without an id", "en", "a"),
    ]
    long = "<p>" + "é" * 700
    return {
        "documents": [(*doc, len(doc[1] or ""), "x") for doc in docs],
        "labels": [(i, i % 2, 0) for i in range(1, 241)],
        "embeddings": [(i, [float(x) for x in rng.choices(range(-50, 50), k=6)] if i != 7 else None, 0) for i in range(1, 131)],
        "pages": [(1, "http://a.example/", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None)],
        "benchmark": [(1, docs[10][1]), (2, "River RIVER boats"), (3, None), (4, "unknown")],
    }


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name, schema in TABLES.items():
        spark.createDataFrame(rows[name], schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def tokens():
    ranks = {token: rank for rank, token in enumerate(bpe.read_ranks(bpe.default_ranks_path()))}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_digests_of_token_ids(spark, folder, rows, tokens):
    expected = []
    for doc_id, text, *_ in rows["documents"]:
        ids = tokens.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), sha256(" ".join(map(str, ids)).encode()), sha256((text or "").encode())))
    assert ordered(jobs.encode_documents(spark, folder).collect()) == ordered(expected)


def test_nearest_of_every_fiftieth_vector(spark, folder, rows):
    vectors = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows["embeddings"] if v}
    found = jobs.nearest_embeddings(spark, folder).collect()
    assert len(found) == 10
    for row in found:
        scores = sorted(((-round(float(v @ vectors[row.query_id]), 12), i) for i, v in vectors.items() if i != row.query_id))
        assert scores[row.rank - 1][1] == row.vec_id and abs(scores[row.rank - 1][0] + row.score) < 1e-9


def test_archived_pages(spark, folder, rows):
    expected = []
    for page_id, _, html in rows["pages"]:
        payload = (html or "").encode()
        kind = ("revisit", 2) if page_id == 1 else ("response", None)
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), *kind))
    assert ordered(jobs.archive_pages(spark, folder).collect()) == ordered(expected)


def test_mix_of_all_documents(spark, folder, rows):
    first, again = (ordered(jobs.mix_documents(spark, folder).collect()) for _ in range(2))
    assert first == again and len(first) == len(rows["documents"])
    sizes = ordered((doc_id, len((text or "").split())) for doc_id, text, *_ in rows["documents"])
    assert [row[:2] for row in first] == sizes and all(0 <= taken <= 3 * size for _, size, *_, taken in first)


@pytest.mark.parametrize(("job", "width", "percent"), [(jobs.group_similar_documents, 4, 85), (jobs.keep_first_of_near_duplicates, 2, 80)])
def test_groups_of_documents(spark, folder, rows, job, width, percent):
    found = job(spark, folder).collect()
    got = sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in found)
    assert got == plain_groups([row[:2] for row in rows["documents"]], width, percent)


def test_languages_of_documents(spark, folder, rows):
    found = {r.doc_id: r for r in jobs.identify_languages(spark, folder).collect()}
    for doc_id, text, *_ in rows["documents"]:
        lang = "de" if "haus" in (text or "").split() else "en" if re.search("[a-z]", text or "") else "und"
        if doc_id is None or doc_id > 240 or lang != "en":
            assert (found[doc_id].held_out, found[doc_id].lang_pred) == (held_out(doc_id), "de" if doc_id and doc_id <= 240 and doc_id % 2 == 0 else lang)
        assert 0 <= found[doc_id].score <= 1


def test_credentials_of_documents(spark, folder, rows):
    found = {r.doc_id: r for r in jobs.find_document_credentials(spark, folder).collect()}
    assert len(found) == len({row[0] for row in rows["documents"]})
    for doc_id, text, *_ in rows["documents"]:
        spans = [f"assign:{m.start()}:{m.end()}" for m in re.finditer(credentials.KINDS[0].pattern, text or "") if len(m[2]) >= 8]
        assert (found[doc_id].n_assign, found[doc_id].n_access, found[doc_id].n_hex) == (len(spans), 0, 0)
        assert found[doc_id].base_sha256 == sha256(",".join(spans).encode())
    assert found[307].n_assign == 1


def test_measures_of_documents(spark, folder, rows):
    found = {r.doc_id: r for r in jobs.rate_documents(spark, folder).collect()}
    for doc_id, text, *_ in rows["documents"]:
        words = (text or "").split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else set()
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(8)}
        row = found[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (row.base_failed and row.kept)


def test_pseudonyms_change_only_texts_with_personal_values(spark, folder, rows):
    found = jobs.pseudonymise_documents(spark, folder).collect()
    assert [r.doc_id for r in found if r.changed] == [307] and len(found) == len(rows["documents"])


def test_quality_of_held_out_documents(spark, folder, rows):
    found = jobs.score_document_quality(spark, folder).collect()
    assert len(found) == len(rows["documents"])
    assert all(r.held_out == held_out(r.doc_id) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id <= 240]
    assert np.mean([r.predicted == r.doc_id % 2 for r in unseen]) > 0.9


def test_best_documents_of_each_item(spark, folder, rows):
    found = jobs.search_documents(spark, folder).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, found)) == plain_search([row[:2] for row in rows["documents"]], rows["benchmark"], 20)


def test_pipeline_keeps_one_clean_document_of_each_group(spark, folder, rows, tokens):
    found = corpus_pipeline.run(spark, folder).collect()
    texts = {row[0]: row[1] for row in rows["documents"]}
    # The copies of document 5 and the texts without letters are gone.
    assert found and not {r.doc_id for r in found} & {300, 301, 302, 303, 304, 305}
    whole = 0
    for row in found:
        text = texts[row.doc_id].replace("password = abcdefgh99", "[SECRET]")
        taken = tokens.decode(row.ids)
        assert row.round_trip and row.ids == tokens.encode_ordinary(taken) and row.n_tokens == len(row.ids)
        # The mix cuts the few documents at which a run of blocks begins or ends; a run may go on at the text's start.
        assert taken == text or taken in text + text
        whole += taken == text
    assert whole >= len(found) - 2 * len({r.source for r in found})


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_empty_results(spark, job, tmp_path):
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).filter(F.lit(True)).count() == 0
