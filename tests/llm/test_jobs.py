"""Test corpus jobs against reference implementations or labels on the sample tables, and on empty input."""

import hashlib
import math
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from panelwright.llm import bpe, jobs, jobs_sql
from panelwright.llm.merkle import DOCUMENT_FIELDS
from panelwright.session import run_concurrently
from tests.llm.support import documents, random_words
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_max_score import reference_top_k
from tests.llm.test_merkle import reference_manifest
from tests.llm.test_near_dedup import reference_duplicate_clusters
from tests.llm.test_prefix_trie import reference_trie
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.llm.test_warc import reference_payloads
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_runs,
    read_records,
    write_table,
)

SAMPLE_FIXTURES = ["tables"]


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in read_records(data_dir, "documents")
    }


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def find_contaminated_doc_ids(data_dir: str) -> set[int]:
    items = [row["text"] for row in read_records(data_dir, "benchmark") if row["text"]]
    return {
        doc_id
        for doc_id, text in read_document_texts(data_dir).items()
        if any(item in text for item in items)
    }


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(bpe.tokenizer_path(jobs.TOKENIZER_FILE)))


@parametrize_runs(jobs.quality_scores, on=SAMPLE_FIXTURES)
def test_quality_filter_keeps_clean_and_drops_most_low_quality_documents(run):
    labeled = run.frame.merge(pd.DataFrame(read_records(run.folder, "labels")))
    keep_rate = labeled.groupby("quality")["keep"].mean()
    assert (
        keep_rate[1] > 0.98
        and keep_rate[0] < 0.15
        and len(run.result) == len(read_document_texts(run.folder))
    )


@parametrize_runs(jobs.near_duplicates, on=SAMPLE_FIXTURES)
def test_near_duplicates(run):
    assert_rows_equal(
        run.result.drop_columns("keep"),
        reference_duplicate_clusters(read_document_texts(run.folder)).items(),
    )


@parametrize_runs(jobs.repeated_passages, on=SAMPLE_FIXTURES)
def test_repeated_passages(run):
    reference = reference_substring_dedup(read_document_texts(run.folder), 100).items()
    assert_rows_equal(
        run.result,
        [
            (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
            for doc_id, (size, spans, deduped) in reference
        ],
    )


@parametrize_runs(jobs.benchmark_contamination, on=SAMPLE_FIXTURES)
def test_contamination_flags_all_verbatim_matches_without_false_positives(run):
    flagged = run.frame.query("contaminated")
    texts = read_document_texts(run.folder)
    assert set(flagged["doc_id"]) >= find_contaminated_doc_ids(run.folder) != set()
    items = {
        row["item_id"]: row["text"].split()
        for row in read_records(run.folder, "benchmark")
    }
    for doc_id, item_ids in zip(flagged["doc_id"], flagged["item_ids"]):
        text, words = " ".join(texts[doc_id].split()), items[item_ids[0]]
        assert any(" ".join(words[i : i + 8]) in text for i in range(len(words) - 7))


@parametrize_runs(jobs.boilerplate_lines, on=SAMPLE_FIXTURES)
def test_boilerplate_lines(run):
    assert run.frame["n_dropped"].sum() > 0
    assert_matches_sql(run.result, run.folder, jobs_sql.BOILERPLATE_LINES_SQL)
    docs = read_records(run.folder, "documents")
    cleaned = reference_line_dedup([(row["source"], row["text"]) for row in docs])
    assert_rows_equal(
        run.result.select(["doc_id", "text"]),
        [(row["doc_id"], text) for row, text in zip(docs, cleaned)],
    )


@parametrize_runs(jobs.url_verdicts, on=SAMPLE_FIXTURES)
def test_url_rules(run):
    assert (
        len(run.result) == len(read_records(run.folder, "pages"))
        and run.result["lower_bound"].null_count == 0
    )
    rule_matches = run.result.filter(run.result["rule"].is_valid()).select(
        ["page_id", "host", "path", "rule", "verdict"]
    )
    assert_matches_sql(rule_matches, run.folder, jobs_sql.URL_RULE_VERDICTS_SQL)


@parametrize_runs(jobs.bpe_round_trip, on=SAMPLE_FIXTURES)
def test_bpe_round_trip(run):
    tokenizer = load_reference_tokenizer()
    texts = read_document_texts(run.folder)
    encoded = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in zip(texts, encoded)
    ]
    assert_rows_equal(run.result, expected)


@parametrize_runs(jobs.warc_round_trip, on=SAMPLE_FIXTURES)
def test_warc_round_trip(run):
    assert_rows_equal(
        run.result,
        reference_payloads(
            [tuple(page.values()) for page in read_records(run.folder, "pages")]
        ),
    )


@parametrize_runs(jobs.nearest_vectors, on=SAMPLE_FIXTURES)
def test_nearest_vectors(run):
    embeddings = read_records(run.folder, "embeddings")
    finite_rows = [
        row
        for row in embeddings
        if np.isfinite(np.array(row["embedding"], float)).all()
    ]
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]]
        for row in finite_rows
    }
    assert_rows_equal(
        run.result,
        reference_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        ),
    )


@parametrize_runs(jobs.document_shards, on=SAMPLE_FIXTURES)
def test_document_shards(run):
    assert_balanced_and_contiguous(run.result.to_pylist(), 24)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in read_document_texts(run.folder).items()
    ]
    assert_rows_equal(run.result.select(["doc_id", "size", "text_crc32"]), expected)


@parametrize_runs(jobs.dataset_manifest, on=SAMPLE_FIXTURES)
def test_dataset_manifest(run):
    rows = [
        tuple(row[name] for name in DOCUMENT_FIELDS)
        for row in read_records(run.folder, "documents")
    ]
    assert_rows_equal(run.result, reference_manifest(rows))


@parametrize_runs(jobs.shared_prefixes, on=SAMPLE_FIXTURES)
def test_shared_prefixes(run):
    conversations = defaultdict(list)
    for row in sorted(
        read_records(run.folder, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert_rows_equal(
        run.result.drop_columns(["node", "parent"]), reference_trie(conversations)
    )


def test_tokenize_preserves_other_columns_and_session_config(spark):
    session = spark.newSession()
    original_max_bytes = session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = session.sql(
        "SELECT 1 AS doc_id, 'a b' AS text, 'own' AS decoded, -1 AS n_tokens, 3 AS others"
    )
    [row] = corpus_pipeline.tokenize(session, docs, "").collect()
    assert (row.decoded, row.others, row.n_tokens) == (
        "own",
        3,
        len(row.token_ids),
    ) and row.token_ids
    assert (
        session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


@parametrize_runs(corpus_pipeline.run, on=SAMPLE_FIXTURES)
def test_pipeline_deduplicates_decontaminates_and_keeps_clean_documents(run):
    kept_ids = set(run.frame["doc_id"])
    clusters = reference_duplicate_clusters(read_document_texts(run.folder))
    assert len({clusters[doc_id] for doc_id in kept_ids}) == len(
        run.result
    ) and not kept_ids & find_contaminated_doc_ids(run.folder)
    clean_ids = {
        row["doc_id"] for row in read_records(run.folder, "labels") if row["quality"]
    } - find_contaminated_doc_ids(run.folder)
    kept_clusters = {clusters[doc_id] for doc_id in kept_ids}
    assert np.mean([clusters[doc_id] in kept_clusters for doc_id in clean_ids]) > 0.98


def test_empty_tables_produce_empty_results(spark, tiny_tables, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(Path(tiny_tables, f"{name}.parquet")).empty_table(),
            tmp_path / f"{name}.parquet",
        )
    standalone_jobs = [
        jobs.repeated_passages,
        jobs.secret_spans,
        jobs.url_verdicts,
        jobs.bpe_round_trip,
        jobs.warc_round_trip,
        jobs.nearest_vectors,
    ]
    all_jobs = [corpus_pipeline.run, *standalone_jobs]
    assert not any(
        run_concurrently(
            spark, lambda job: job(spark, str(tmp_path)).collect(), all_jobs
        )
    )


def test_each_stage_handles_edge_cases_and_preserves_schema(spark, tmp_path):
    texts = {
        doc_id: " ".join(random_words(doc_id, 80, vocabulary=60))
        for doc_id in range(60)
    }
    write_table(
        spark,
        tmp_path,
        "labels",
        [(doc_id, 1, 0) for doc_id in [*texts, None]],
        "doc_id long, quality int, toxic int",
    )
    data_dir = write_table(
        spark,
        tmp_path,
        "benchmark",
        [(0, texts[7][:120]), (1, None)],
        "item_id long, text string",
    )
    texts[60] = " ".join(random_words(60, 100_000, vocabulary=60))
    rows = [(doc_id, f"ax bx\n{text}") for doc_id, text in texts.items()]
    rows += [
        rows[3],
        (61, f"{texts[5]} ax"),
        (62, "### $$$ " * 30),
        (63, None),
        (64, ""),
        (None, texts[9]),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "'site' AS source", "0 AS n_chars"
    )

    expected_ids = {
        "quality": [*texts, 3, 61],
        "line_dedup": [*texts, 3, 61],
        "near_dedup": texts,
    }
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert sorted(row.doc_id for row in docs[["doc_id"]].collect()) == sorted(
            expected_ids.get(name, set(texts) - {7})
        )
    tokenizer = load_reference_tokenizer()
    for row in docs.toArrow().to_pylist():
        text = texts[row["doc_id"]]
        assert (row["token_ids"], row["n_chars"]) == (
            tokenizer.encode(text).ids,
            len(text),
        )
