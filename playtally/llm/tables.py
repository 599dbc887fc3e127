"""Readers for corpus tables, stored as ``<name>.parquet`` in a directory, and their tokenizer."""

import os

from pyspark.sql import DataFrame, SparkSession

from playtally.llm.piece_model import PieceModel
from playtally.sources.tables import table_path

TOKENIZER_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_tokenizer(tokenizer_dir: str = "") -> PieceModel:
    """Load the standard tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return PieceModel.read(os.path.join(model_dir, TOKENIZER_FILE))
