"""Load the tables, vocabularies and pseudonymisation secret used by the corpus queries and the pipeline."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from wallglean.llm.byte_bpe import Vocabulary

logger = logging.getLogger(__name__)

# When listing configuration, Spark redacts the value of any key that contains "secret".
SECRET_SETTING = "spark.wallglean.pseudonyms.secret"

_DEMO_SECRET = "public trial key"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary."""
    return Vocabulary.from_rank_file(
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymisation secret. If unset, log a warning and fall back to a public demo key."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", SECRET_SETTING
        )
    return secret or _DEMO_SECRET
