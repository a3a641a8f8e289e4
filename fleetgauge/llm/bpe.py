"""Shuffle-free byte-level BPE encoding and decoding that matches the output of the tokenizers library.

``token_ids`` is an array of integers or, if ``packed``, one binary value of little-endian 32-bit integers, the
format used by training frameworks. Special token strings in the text are encoded as those tokens. Null or empty
text produces no tokens.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from fleetgauge.llm.batches import make_elementwise_udf, with_computed_fields
from fleetgauge.llm.bpe_transducer import PACKED_DTYPE, Decoder, Encoder
from fleetgauge.llm.bpe_vocabulary import Vocabulary
from fleetgauge.llm.corpus import text_or_empty


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. With ``decode``, also decode the IDs to ``decoded_text`` in the same pass."""

    def make_encode_fn():
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)

        def encode(text: str) -> tuple:
            packed_ids = encoder.encode(text)
            ids = np.frombuffer(packed_ids, PACKED_DTYPE)
            encoded = packed_ids if packed else ids.astype(np.int32), len(ids)
            return (*encoded, decoder.decode(ids)) if decode else encoded

        return encode

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_computed_fields(
        docs,
        text_or_empty(),
        make_encode_fn,
        f"{schema}, decoded_text string" if decode else schema,
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded_text`` by decoding ``token_ids``, which may be packed or an array.

    Null input decodes to an empty string. Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    packed = isinstance(df.schema["token_ids"].dataType, BinaryType)

    def make_decode_fn():
        decoder = Decoder(vocabulary)
        if packed:
            return lambda packed_ids: (
                decoder.decode(np.frombuffer(packed_ids or b"", PACKED_DTYPE)),
            )
        return lambda ids: (decoder.decode(np.array(ids or [], np.int64)),)

    source = F.col("token_ids") if packed else F.array_compact("token_ids")
    return with_computed_fields(df, source, make_decode_fn, "decoded_text string")


def token_count(vocabulary: Vocabulary) -> Column:
    """Return a column with the number of tokens in each document's text."""

    def make_count_fn():
        encoder = Encoder(vocabulary)
        return lambda text: len(encoder.encode(text)) // PACKED_DTYPE.itemsize

    return make_elementwise_udf(make_count_fn, "long")(text_or_empty())
