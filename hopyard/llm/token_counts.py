"""Count tokens by encoding texts in batches inside an Arrow UDF that returns only the lengths.

Long texts are first split at spaces where tokenization is unaffected. The pieces are batched by
byte size, so tokenizer memory usage is independent of text length. No shuffle is required.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopyard.llm.tasks import balanced_ranges, byte_lengths, make_text_udf
from hopyard.llm.tokenizer import Tokenizer, TokenizerFile, split_at_spaces, load


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    text_col: str = "text",
    piece_bytes: int = 1 << 10,
    batch_bytes: int = 256 << 10,
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full text.

    BOS and EOS tokens are not counted, and null or empty text counts as 0. A span with no safe
    space is split between characters that no token joins. If there is no such boundary either (e.g.
    a single repeated letter), the span is encoded whole. All rows and columns are preserved.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        model = load(tokenizer)
        pieces, piece_offsets = split_at_spaces(texts, model.space, piece_bytes)
        lengths = np.zeros(len(pieces), np.int64)
        for start, stop in balanced_ranges(byte_lengths(pieces), batch_bytes):
            lengths[start:stop] = _token_lengths(model, pieces[start:stop].to_pylist())
        return pa.array(np.add.reduceat(lengths, piece_offsets[:-1]))

    return docs.withColumn(
        "n_tokens", make_text_udf(docs.sparkSession, count_batch, "long")(text_col)
    )


def _token_lengths(model: Tokenizer, batch: list[str]) -> list[int]:
    # A piece that exceeds the batch size limit is always in a batch of its own.
    if len(batch) == 1:
        return [sum(map(len, model.encode_stretch(batch[0])))]
    return [len(ids) for ids in model.encode(batch)]
