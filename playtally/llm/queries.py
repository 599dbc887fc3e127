"""Full-table queries for each corpus operator, with digests in place of texts and token lists.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import katz, pieces
from playtally.llm.decontamination import flag_contaminated_documents
from playtally.llm.embedding_dedup import find_near_duplicate_vectors
from playtally.llm.line_dedup import deduplicate_lines
from playtally.llm.quality import score_quality
from playtally.llm.simhash import find_near_duplicate_groups
from playtally.llm.substring_dedup import deduplicate_word_spans
from playtally.llm.suffix_array_dedup import deduplicate_byte_spans
from playtally.llm.tables import read_corpus_table, read_tokenizer
from playtally.llm.url_filter import ALLOW, BLOCK, apply_url_rules

# Default URL rules, as (host, path, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
FOLDS, HELD_OUT_FOLD = 7, 2


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(column: Column | str, name: str) -> Column:
    return F.sha2(column, 256).alias(f"{name}_sha256")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's co-trained quality and toxicity scores and its ``kept`` flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(docs.select("doc_id", "text", "lang", "source"), labels)
    return scored.select(
        "doc_id", "kept", *(c for c in scored.columns if c.endswith("_score"))
    )


def embedding_near_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Return each vector's near-duplicate count and group. The smallest id per group is kept."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return find_near_duplicate_vectors(vectors, threshold).drop("embedding")


def substring_dedup(
    spark: SparkSession, data_dir: str, min_words: int = 13
) -> DataFrame:
    """Remove word spans that appear in an earlier document, and summarise the remaining text."""
    deduplicated = deduplicate_word_spans(
        _read_document_texts(spark, data_dir), min_words
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256("text", "kept")
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode each document with a trailing EOS id, decode it, and summarise the ids and text."""
    model = read_tokenizer(tokenizer_dir)
    encoded = pieces.encode(_read_document_texts(spark, data_dir), model).select(
        "doc_id", "ids"
    )
    return pieces.decode(encoded, model).select(
        "doc_id",
        F.array_size("ids").cast("bigint").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " "), "ids"),
        _sha256("decoded", "decoded"),
    )


def line_dedup(spark: SparkSession, data_dir: str, window: int = 3) -> DataFrame:
    """Remove previously seen spans of consecutive lines from each document."""
    deduplicated = deduplicate_lines(_read_document_texts(spark, data_dir), window)
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def katz_scores(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Return each document's log probability under a Katz model trained with one fold held out."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model, scores = katz.train_and_score(
        _read_document_texts(spark, data_dir), ~is_held_out, katz.KatzSettings(order)
    )
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.estimates.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Remove long byte spans that occur more than once, and summarise the remaining text."""
    return deduplicate_byte_spans(
        _read_document_texts(spark, data_dir), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.array_size("spans").cast("bigint").alias("n_spans"),
        _sha256("kept", "kept"),
    )


def simhash_near_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and group. The smallest id per group is kept."""
    groups = find_near_duplicate_groups(
        _read_document_texts(spark, data_dir), shingle_words, radius
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def benchmark_decontamination(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Flag documents that contain a benchmark question, either verbatim or re-parameterised."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated_documents(
        _read_document_texts(spark, data_dir), benchmark, window
    ).select(
        "doc_id",
        "contaminated",
        "leak_kind",
        "leaked_windows",
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        F.get("item_ids", 0).alias("first_item_id"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, its best match in ``URL_RULES``, and the verdict."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(F.inline(rule_array).alias("host", "path", "verdict"))
    return apply_url_rules(pages, rules).drop("url")
