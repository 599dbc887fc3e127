"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the previous stage's output and the data directory, from which it reads any other
tables it needs. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import pieces
from playtally.llm.decontamination import flag_contaminated_documents
from playtally.llm.line_dedup import deduplicate_lines
from playtally.llm.quality import score_quality
from playtally.llm.simhash import drop_near_duplicates
from playtally.llm.steps import store
from playtally.llm.tables import read_corpus_table, read_tokenizer


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns and pack all but ``text`` into a struct to prevent overwrites."""
    passthrough_cols = [f"`{name}`" for name in docs.columns if name != "text"]
    return docs.select(*required_cols, F.struct(*passthrough_cols).alias("given"))


def _restore_passthrough_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select("given.*", "text").select(
        *(f"`{name}`" for name in docs.columns)
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic."""
    packed_df = _pack_passthrough_columns(docs, "doc_id", "text", "lang", "source")
    scored_df = score_quality(packed_df, read_corpus_table(spark, sf_dir, "labels"))
    return _restore_passthrough_columns(scored_df.where("kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and drop any documents left blank as a result."""
    deduped_df = deduplicate_lines(_pack_passthrough_columns(docs, "doc_id", "text"))
    filtered_df = deduped_df.where(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return _restore_passthrough_columns(filtered_df, docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = flag_contaminated_documents(
        _pack_passthrough_columns(docs, "doc_id", "text"), benchmark_df
    )
    return _restore_passthrough_columns(flagged_df.where("NOT contaminated"), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids with byte spans, and flag whether the text round-trips."""
    encoded_df = pieces.encode_and_verify(
        docs.select("doc_id", "text"), read_tokenizer()
    )
    return encoded_df.withColumn("n_tokens", F.array_size("ids").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
