"""SentencePiece encoding and decoding in a single scan, without a shuffle."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.piece_model import PieceModel
from tapeline.llm.tasks import apply_text_kernel, broadcast_model
from tapeline.llm.transducer import Decoder, Encoder

MAX_MODEL_BYTES = 16 * 2**20
_BLOCK_BYTES = 2 * 2**20


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a unigram or BPE model from a local file, which must be small enough to broadcast."""
    if Path(path).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is larger than {MAX_MODEL_BYTES} bytes")
    return PieceModel.parse(Path(path).read_bytes())


def encode_pieces(
    docs_df: DataFrame, model: PieceModel, output_col: str = "pieces"
) -> DataFrame:
    """Encode ``text`` into the struct column ``output_col``, with ``ids`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false when encoding is
    lossy, for example for a literal space marker. No BOS or EOS ids are added. Null and empty
    texts have no ids and pass the round trip; invalid UTF-8 is replaced with U+FFFD. All rows and
    all other columns are preserved.
    Long texts are not truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    codec_broadcast = broadcast_model(
        docs_df.sparkSession, (Encoder(model), Decoder(model))
    )

    def encode(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec_broadcast.value
        ids = encoder.encode(texts)
        is_lossless = pc.equal(decoder.decode(ids), texts.fill_null(""))
        return pa.StructArray.from_arrays([ids, is_lossless], ["ids", "round_trip"])

    schema = "ids array<int>, round_trip boolean"
    encoded = apply_text_kernel(encode, F.make_valid_utf8("text"), schema, _BLOCK_BYTES)
    return docs_df.withColumn(output_col, encoded)


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str, output_col: str = "text"
) -> DataFrame:
    """Decode the array column ``ids_col`` into the string column ``output_col``.

    A null array decodes to null. Control ids emit nothing; unknown, null and out-of-range ids emit
    U+2047 surrounded by spaces; each invalid UTF-8 byte emits U+FFFD.
    """
    decoder_broadcast = broadcast_model(df.sparkSession, Decoder(model))

    def decode(id_lists: pa.Array) -> pa.Array:
        return decoder_broadcast.value.decode(id_lists)

    return df.withColumn(output_col, F.arrow_udf(decode, "string")(ids_col))
