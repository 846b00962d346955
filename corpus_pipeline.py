"""Corpus pipeline: quality filtering, boilerplate removal, near-deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All
stages but the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct

from panelwright.llm import bpe
from panelwright.llm.decontamination import find_contamination
from panelwright.llm.jobs import TOKENIZER_FILE, read_documents, get_trusted_doc_ids
from panelwright.llm.line_dedup import remove_boilerplate
from panelwright.llm.near_dedup import cluster_near_duplicates
from panelwright.llm.quality import classify_quality
from panelwright.llm.tables import store, filter_by_ids, exclude_ids
from panelwright.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier finds similar to the trusted set. Drop those with no words or no id.

    Cross-fitting lets every trusted document contribute to both training and threshold calibration.
    """
    return filter_by_ids(
        docs,
        classify_quality(
            docs, get_trusted_doc_ids(spark, sf_dir), cross_fit=True
        ).where("keep"),
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines from ``text`` and recompute ``n_chars``. No rows are dropped."""
    return remove_boilerplate(docs, with_counts=False).withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, with the smallest id. Rows with a null id are dropped."""
    kept_id_counts = store(
        cluster_near_duplicates(docs).where("keep").groupBy("doc_id").count(),
        "kept-documents",
    )
    deduplicated = filter_by_ids(
        docs, kept_id_counts.where("count > 1")
    ).dropDuplicates(["doc_id"])
    return filter_by_ids(docs, kept_id_counts.where("count = 1")).union(deduplicated)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null text are kept."""
    return exclude_ids(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where(
            "contaminated"
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``decoded_sha256``, the digest of the decoded tokens.

    Existing columns with these names are overwritten; all others are preserved. Null text produces no tokens.
    """
    texts = docs.select(struct("*").dropFields("text").alias("others"), "text")
    encoded = bpe.round_trip(texts, bpe.tokenizer_path(TOKENIZER_FILE))
    row = col("others").withField("token_ids", col("token_ids"))
    row = row.withField("n_tokens", size("token_ids").cast("long"))
    row = row.withField("decoded_sha256", sha2("decoded", 256))
    return encoded.select(row.alias("row")).select("row.*")


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared storage and reading it back."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
