"""The operators of this package applied to whole tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import archives, decontamination, html, language_model, lexical_search, near_duplicates, quality, secrets, sharding, substrings, tokens, urls
from tallyframe.storage import shared_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether weak supervision keeps it."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.document_quality(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(documents, _table(spark, tables_dir, "benchmark"))
    items = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        decontamination.n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.size("hit_begins") > 0).alias("contaminated"),
    )


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return tokens.encoded_and_decoded(documents).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def shard_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard (of 40, nearly equal in bytes) and the slot in it of every document."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return sharding.sharded_texts(documents, 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


URL_RULES = [
    urls.UrlRule("net", "/", "block"),
    urls.UrlRule("example.net", "/en/", "allow"),
    urls.UrlRule("example.com", "/de/", "block"),
    urls.UrlRule("org", "/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and the rule that says so."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judged_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "url_score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html.extracted(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as it is found again in WARC packages that are written first."""
    folder = f"{shared_folder(spark)}/packages/{uuid.uuid4().hex}"
    packages = archives.written(_table(spark, tables_dir, "pages"), folder)
    return archives.stored_records(spark, packages, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in repeated passages, and a digest of the words that stay."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return substrings.without_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.duplicate_groups(documents, gram=4, similarity=0.85)


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by a language model that four fifths of them train."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = language_model.scored(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for the text of each benchmark item."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return lexical_search.best_documents(documents, _table(spark, tables_dir, "benchmark"), top=10)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, where they stand, and what learned formats add."""
    found = secrets.found_secrets(_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select("doc_id", *map(counted, secrets.KINDS[:3]), F.sha2(listed(patterns), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
