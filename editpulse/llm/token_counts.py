"""Token counts of texts, as the tokenizers library would give them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from editpulse.llm.pretokens import encoder, read_vocabulary
from editpulse.llm.words import blocks

#: Texts with more tokens do not fit the usual context window.
CONTEXT_TOKENS = 1024


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of ``text``; a null or empty text has none.

    ``tokenizer_path`` is a byte-level BPE file that the driver can read; its content,
    a few megabytes at most, travels with the function.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([encoder(vocabulary).encode(block)[1] for block in blocks(texts)] or [[]]), pa.int64())

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``; columns of these names are replaced."""
    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("n_tokens", token_count(F.col(text), tokenizer_path))
            .withColumn("over_limit", F.col("n_tokens") > limit))
