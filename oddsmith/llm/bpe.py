"""BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Both are map-only operations with no shuffle. The tokenizer file is read and indexed once on the
driver, and the index is broadcast; its size depends on the vocabulary, not on the data.
See ``merge_table`` for how candidate tokens are generated and verified.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.columns import unique_column_name
from oddsmith.llm.batches import limit_arrow_batch_size, slice_bounds
from oddsmith.llm.bpe_vocabulary import BpeDecoder, BpeEncoder
from oddsmith.llm.frames import valid_utf8_text


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, without truncation, padding or BOS/EOS tokens.

    ``with_decoded`` also adds the output of ``decode``, avoiding a second round trip to Python.
    Special tokens that appear literally in a text are encoded as their own ids, and invalid UTF-8
    bytes are treated as replacement characters.

    All rows and other columns are preserved. Rows are encoded independently, so duplicates get the
    same ids and ``doc_id`` is not used. Null or empty text yields no ids. Texts and words may be
    of any length. Among pairs of equal rank, the leftmost is merged first. Empty input returns no
    rows, and existing columns with the same name as an output column are overwritten.
    """
    definition = _definition(tokenizer_path)
    load_codecs = _broadcast_by_value(
        docs.sparkSession, (BpeEncoder(definition), BpeDecoder(definition))
    )
    output_types = {"ids": "array<int>"} | (
        {"decoded": "string"} if with_decoded else {}
    )

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in output_types.items())
    )
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = load_codecs()
        for texts in batches:
            for bounds in slice_bounds(pc.binary_length(texts)):
                ids = encoder.encode(texts.slice(*bounds))
                results = [ids, decoder.decode(ids)] if with_decoded else [ids]
                yield pa.StructArray.from_arrays(results, list(output_types))

    struct_col = unique_column_name("encoded")
    encoded_df = docs.withColumn(struct_col, encode_texts(valid_utf8_text()))
    return encoded_df.withColumns(
        {name: F.col(struct_col)[name] for name in output_types}
    ).drop(struct_col)


def decode(
    df: DataFrame, tokenizer_path: str, skip_special_tokens: bool = False
) -> DataFrame:
    """Add ``decoded``, the result of applying the tokenizer's decoder to each row's ``ids``.

    All rows and other columns are preserved. A null array decodes to null, an empty one to an empty
    string. Null or unknown ids are skipped, and invalid UTF-8 bytes become replacement characters.
    """
    load_decoder = _broadcast_by_value(
        df.sparkSession, BpeDecoder(_definition(tokenizer_path), skip_special_tokens)
    )

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = load_decoder()
        for id_lists in batches:
            for bounds in slice_bounds(id_lists.value_lengths()):
                yield decoder.decode(id_lists.slice(*bounds))

    return df.withColumn("decoded", decode_ids(F.col("ids").cast("array<bigint>")))


def _definition(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _broadcast_by_value[Value](
    spark: SparkSession, value: Value
) -> Callable[[], Value]:
    """Broadcast a value with its class definitions and return a loader for a task-local copy."""
    limit_arrow_batch_size(spark)
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(pickled.value)
