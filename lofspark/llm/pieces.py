"""SentencePiece ids of texts and back, through a table of distinct marked words.

The library marks every space with ``▁`` and puts one marker before the text.
Where no piece of the model has a marker after another character, merges never
leave a marked word (``▁word``), so each distinct one is segmented once and the
ids of a text are joined by position. The ids equal those of the library.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lofspark.llm.chunks import ChunkTable, id_lists
from lofspark.llm.tables import read

MARKER = "▁"
_PROBE = "  ﬁ ²  a\n b "


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Callable[[str], bytes]:
    """A text's ids as bytes; the worker's table of marked words behind it outlives a task."""
    processor = _processor(model)
    # The library puts the marker before each word.
    table = ChunkTable(lambda words: [array("i", ids).tobytes() for ids in processor.encode(words, num_threads=1)])

    def encode(text: str) -> bytes:
        # Only a single space between words is a marker of one word.
        if "  " in text or MARKER in text or text[:1] == " " or text[-1:] in ("", " "):
            return array("i", processor.encode(text)).tobytes()
        return table.joined(text.split(" "))

    return encode


def _require_marked_words(model: bytes) -> None:
    processor = _processor(model)
    crossing = re.compile(f"[^{MARKER}]{MARKER}")
    if any(crossing.search(processor.id_to_piece(i)) for i in range(processor.get_piece_size())):
        raise ValueError("the model has pieces that go on past a space, so words can't be segmented one by one")
    if processor.decode(processor.encode(_PROBE)) != _PROBE:
        raise ValueError("the model rewrites texts before it segments them")


def encode(text: Column, model_path: str | None = None) -> Column:
    """Ids (``array<int>``) of ``text`` without begin or end ids; null and empty texts give an empty array.

    ``model_path`` names a BPE model of the driver's machine, by default
    ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``; tasks receive its bytes. A model
    that joins pieces across spaces or normalises texts raises a ``ValueError``.
    """
    model = _model(model_path)
    _require_marked_words(model)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encode_text = _encoder(model)
        return id_lists(encode_text(x.as_py() or "") for x in texts)

    return ids(text)


def decode(ids: Column, model_path: str | None = None) -> Column:
    """Text of an array of ids, as the library decodes it; null and empty arrays give an empty text."""
    model = _model(model_path)

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        found: list[str] = []
        for at in range(0, len(lists), 500):
            part = lists.slice(at, 500)
            flat = part.flatten().to_numpy().tolist()
            ends = np.cumsum(part.value_lengths().fill_null(0).to_numpy()).tolist()
            found += _processor(model).decode([flat[a:b] for a, b in zip([0, *ends], ends)], num_threads=1)
        return pa.array(found, pa.string())

    return text(ids)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    coded = read(spark, folder, "documents").select("doc_id", encode(F.col("text")).alias("ids"))
    return coded.select("doc_id", "ids", decode(F.col("ids")).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
