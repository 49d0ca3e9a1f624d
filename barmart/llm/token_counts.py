"""Per-document token counts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from barmart.llm.batches import BATCH_BYTES
from barmart.llm.columns import sanitize_utf8
from barmart.llm.tokenizing import TextEncoder, load_encoder_factory


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full text, excluding BOS and EOS tokens.

    An Arrow UDF encodes batches of `batch_bytes`, regardless of row count. Longer texts are split
    at safe boundaries across several batches. Only the text is sent to Python, only the counts
    are returned, and no shuffle is needed.

    Null text is treated as empty, so both counts are zero. Duplicate rows are each counted.
    """
    encoder_factory = load_encoder_factory(tokenizer_path)

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(encoder_factory(), batch_bytes)
        for texts in batches:
            yield pa.array(encoder.lengths(texts))

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens(sanitize_utf8("text"))}
    )
