"""Jobs that run the corpus operators with production settings on the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    greatest,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    substring_index,
    transform,
)

from panelwright.llm import bpe
from panelwright.llm.decontamination import find_contamination
from panelwright.llm.line_dedup import remove_boilerplate
from panelwright.llm.max_score import quantize, top_k
from panelwright.llm.merkle import build_manifest
from panelwright.llm.near_dedup import cluster_near_duplicates
from panelwright.llm.prefix_trie import build_trie
from panelwright.llm.quality import classify_quality
from panelwright.llm.secret_scan import BASE_RULES, find_secrets
from panelwright.llm.sharding import assign_shards
from panelwright.llm.substring_dedup import remove_duplicate_substrings
from panelwright.llm.tables import materialize_lookup_table, store
from panelwright.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from panelwright.llm.warc import describe_payloads, write_archives
from panelwright.llm.warc_reader import read_archives
from panelwright.session import allocate_unique_path
from panelwright.sources.files import StorePath
from panelwright.sources.tables import read_table, table_path

TOKENIZER_FILE = "word_bpe_49k.json"

SHARD_COUNT = 24

# A record's size is the byte length of its text plus this many bytes for its id.
_ID_BYTES = 8

# Spark's minimum file split size.
_SMALLEST_SPLIT_BYTES = 4 << 20

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Read the documents table, repartitioning only if it has too few input splits to use every core."""
    docs = read_table(spark, tables, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = StorePath(spark, table_path(tables, "documents")).size()
    if (
        size_bytes >= num_cores * _SMALLEST_SPLIT_BYTES
        or len(docs.inputFiles()) >= num_cores
    ):
        return docs
    return docs.repartition(num_cores, "doc_id")


def get_trusted_doc_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ids of documents labelled as good quality and not labelled as toxic."""
    return (
        read_table(spark, tables, "labels")
        .where("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity under a model trained on the trusted documents, and flag whether to keep it."""
    return classify_quality(
        read_documents(spark, data_dir), get_trusted_doc_ids(spark, data_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose bags of five-word shingles have a weighted Jaccard similarity of at least 0.8."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes, keeping the first occurrence, and summarise each document."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted numbers, names and units."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, meaning those that occur in too many documents from the same source."""
    cleaned = remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the password, key and token spans in each document, with counts and a digest for the three base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the labelled pages of its host and domain."""
    pages = read_table(spark, data_dir, "pages")
    page_labels = label_pages(
        pages,
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels"),
    )
    return filter_urls(pages, page_labels, URL_RULES)


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url`` and ``is_bad`` for pages whose article matches a labelled document.

    A page is bad if any matching label is low quality or toxic. Labels are keyed by document and pages have no document
    id, so the join key is a hash of the text with whitespace and punctuation removed.
    """

    def fingerprint(text: Column) -> Column:
        return md5(
            regexp_replace(coalesce(text, lit("")), r"[\s\p{Punct}]+", "")
        ).alias("wording")

    article_html = substring_index(
        substring_index("html", "</article>", 1), "</h1>", -1
    )
    articles = pages.select(
        "url", fingerprint(regexp_replace(article_html, r"<[^<>]*>|&#?\w+;", ""))
    )
    doc_labels = labels.select(
        "doc_id", greatest(col("quality") == 0, col("toxic") == 1).alias("is_bad")
    )
    non_empty_docs = docs.where(col("text").rlike(r"[^\s\p{Punct}]"))
    labelled_docs = non_empty_docs.select("doc_id", fingerprint(col("text"))).join(
        doc_labels, "doc_id"
    )
    labels_by_fingerprint = materialize_lookup_table(
        labelled_docs.groupBy("wording").agg(F.max("is_bad").alias("is_bad")),
        "labelled-wordings",
    )
    return articles.join(labels_by_fingerprint, "wording").drop("wording")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to BPE token ids and decode it again, returning digests of the ids and the decoded text."""
    tokenizer_file = bpe.tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    digests = bpe.round_trip(
        read_documents(spark, data_dir).select("doc_id", "text"),
        tokenizer_file,
        packed=True,
    ).select(
        "doc_id",
        expr("length(token_ids) DIV 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
    return store(digests, "token-digests")


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read the records back and summarise them."""
    archive_dir = archive_dir or allocate_unique_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return describe_payloads(read_archives(spark, archive_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by quantised inner product for each embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k(vectors.where(col("vec_id") % 20 == 0), vectors, 20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 24 shards with equal row counts, returning each record's location, size and checksum.

    ``law`` names the layout's guarantee. A row's shard depends on the load of the other shards, so ``grown_shard``, its
    shard after growth, cannot be derived from its id alone and is null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = (length(text_bytes).cast("long") + _ID_BYTES).alias("size")
    checksum = crc32(text_bytes).alias("text_crc32")
    sharded = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", size, checksum),
        SHARD_COUNT,
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Merkle root over all documents and an inclusion proof for each one."""
    return build_manifest(read_table(spark, data_dir, "documents"))


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix, the number of conversations sharing it and the saving from caching it."""
    return build_trie(read_table(spark, data_dir, "conversations")).with_end_digests()
