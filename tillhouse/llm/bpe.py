"""Encode text as BPE token ids and decode it again, map-side and without a shuffle.

Only the vocabulary is broadcast, and its size is that of the tokenizer file.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillhouse.llm.columns import text_or_empty, with_struct_fields
from tillhouse.llm.tasks import make_scalar_udf
from tillhouse.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary


def broadcast_vocabulary(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    return spark.sparkContext.broadcast(Vocabulary.from_file(tokenizer_path))


def encode(docs_df: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Tokenize `text` without truncation, adding `token_ids` and the token count `n_tokens`.

    The ids are an array or, with `packed`, one binary value of little-endian unsigned 32-bit integers, the layout
    that training jobs memory-map. Null and empty texts have no tokens. All rows are preserved, including duplicates.
    Existing columns are preserved too, unless they share a name with an output column.
    """
    vocabulary = broadcast_vocabulary(docs_df.sparkSession, tokenizer_path)

    def encode_text(text: str) -> tuple:
        ids = vocabulary.value.encode(text)
        return ids.tobytes() if packed else ids.astype(np.int32), len(ids)

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_struct_fields(
        docs_df,
        make_scalar_udf(docs_df.sparkSession, encode_text, schema)(text_or_empty()),
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids` (packed or an array) into a `decoded` column, replacing any existing one.

    Null decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    vocabulary = broadcast_vocabulary(df.sparkSession, tokenizer_path)

    def decode_ids(ids: bytes | list[int | None] | None) -> str:
        if isinstance(ids, bytes):
            return vocabulary.value.decode(np.frombuffer(ids, TOKEN_ID_DTYPE))
        return vocabulary.value.decode(
            np.array([token for token in ids or () if token is not None], np.int64)
        )

    decoded = make_scalar_udf(df.sparkSession, decode_ids, "string")(col("token_ids"))
    return with_struct_fields(df, struct(decoded.alias("decoded")))
