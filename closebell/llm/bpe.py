"""BPE encoding via a lookup table of distinct corpus words, and decoding via a table of token pieces.

Texts are split into words, each distinct word is encoded once, and the token ids are joined back to
the word positions. Word frequencies are heavily skewed, so the join is split in two. A bounded set of
the most frequent words is broadcast and joined map-side. The remaining words go through a shuffle
join, which then has no hot keys. The frequency threshold does not affect the result.

Token ids are stored in the format training loaders read: one binary value of little-endian uint32s.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closebell.llm.arrays import (
    chunk_by_bytes,
    from_bytes,
    sizes_to_offsets,
    encode_varints,
    to_bytes_and_offsets,
    split_batches,
    decode_varints,
)
from closebell.llm.documents import select_texts
from closebell.llm.tokenizer import build_piece_table, split_for_encoding, encode_word
from closebell.llm.words import Words
from closebell.storage.scratch import (
    materialise,
    new_scratch_path,
    temporary_scratch,
    write_and_reload,
)

BROADCAST_BYTES = 16 << 20

# Per-word overhead in the broadcast, on top of the word's text and token ids.
_BYTES_PER_WORD = 8
_RARE_RANK = 0
_JOIN_KEYS = ["owner", "version"]


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``count`` and varint-encoded token ``ids``."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_words(words: pa.Array) -> pa.Array:
        ids = [
            encode_word(tokenizer_broadcast.value, word) for word in words.to_pylist()
        ]
        return encode_varints(
            np.fromiter(chain.from_iterable(ids), int),
            sizes_to_offsets(np.fromiter(map(len, ids), int)),
        )

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(_count_words, "word STRING, count BIGINT")
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return word_counts.withColumn("ids", F.arrow_udf(encode_words, "binary")("word"))


def encode(
    docs: DataFrame, tokenizer: Tokenizer, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` per row, exactly matching the tokenizer's output for the full text.

    Null and empty texts produce no tokens, and nothing is truncated. Duplicate rows and rows with a null
    ``doc_id`` are preserved. Other columns are ignored. At most ``broadcast_bytes`` of the word table are broadcast.
    """
    spark = docs.sparkSession
    # Every rare-word occurrence carries the join key, so keep it small: the document id and half of the text hash.
    texts = select_texts(docs).selectExpr(
        "coalesce(document.doc_id, document.text_hash) AS owner",
        "int(shiftright(document.text_hash, 32)) AS version",
        "document.doc_id",
        "text",
    )
    rare_ids_path = new_scratch_path(spark, "rare-words")
    with temporary_scratch():
        word_table = materialise(build_word_table(docs, tokenizer), "words")
        is_frequent = F.col("count") >= _min_count_for_broadcast(
            word_table, broadcast_bytes
        )
        frequent = (
            word_table.filter(is_frequent).toArrow().sort_by([("count", "descending")])
        )
        words, ids = (frequent[name].combine_chunks() for name in ("word", "ids"))
        frequent = spark.sparkContext.broadcast({"word": words, "ids": _as_uint32(ids)})
        occurrences = texts.mapInArrow(
            partial(_extract_rare_words, frequent),
            "owner BIGINT, version INT, position INT, word STRING",
        )
        rare_ids = (
            occurrences.join(word_table.filter(~is_frequent), "word")
            .groupBy(_JOIN_KEYS)
            .agg(
                F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"].alias(
                    "rare_ids"
                )
            )
        )
        rare_ids = write_and_reload(rare_ids, rare_ids_path)
    word_ranks = texts.mapInArrow(
        partial(_encode_as_ranks, frequent),
        "owner BIGINT, version INT, doc_id BIGINT, ranks BINARY",
    )
    joined = word_ranks.join(rare_ids, _JOIN_KEYS, "left")
    return joined.mapInArrow(
        partial(_assemble_token_ids, frequent),
        "doc_id BIGINT, n_tokens BIGINT, ids BINARY",
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's token ``ids`` into a ``text`` column, including special tokens.

    Ids are looked up in a broadcast, vocabulary-sized table of pieces. As in the tokenizer itself,
    unknown ids are skipped and invalid UTF-8 is replaced with U+FFFD. Null ids decode to an empty
    string. Other columns pass through, and an existing ``text`` column is overwritten.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(build_piece_table(tokenizer))

    def decode_batch(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([], pa.string()),
                *(
                    _decode_token_ids(ids[chunk], pieces.value)
                    for chunk in chunk_by_bytes(ids)
                ),
            ]
        )

    return encoded.withColumn("text", F.arrow_udf(decode_batch, "string")("ids"))


def _min_count_for_broadcast(word_table: DataFrame, broadcast_bytes: int) -> int:
    """Return the count threshold at which words fit the broadcast budget, using at most 1,024 histogram buckets."""
    size = F.sum(F.octet_length("word") + F.length("ids") + _BYTES_PER_WORD)
    buckets = (
        word_table.groupBy(F.floor(F.log2("count") * 16))
        .agg(F.max("count"), size)
        .collect()
    )
    for _, max_count, bucket_bytes in sorted(buckets, reverse=True):
        broadcast_bytes -= bucket_bytes
        if broadcast_bytes < 0:
            return max_count + 1
    return 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = split_for_encoding(batch["text"])
        yield pa.record_batch(
            {
                "word": words.terms,
                "count": np.bincount(words.codes, minlength=len(words.terms)),
            }
        )


def _rank_words(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    """Yield document batches with their words and each word's 1-based frequency rank (``_RARE_RANK`` if rare)."""
    for batch in split_batches(batches, "text"):
        words = split_for_encoding(batch["text"])
        term_indices = (
            pc.index_in(frequent.value["word"], words.terms).fill_null(-1).to_numpy()
        )
        ranks = np.full(len(words.terms), _RARE_RANK, np.uint32)
        ranks[term_indices[term_indices >= 0]] = np.flatnonzero(term_indices >= 0) + 1
        yield batch.drop_columns("text"), words, ranks[words.codes]


def _extract_rare_words(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for documents, words, ranks in _rank_words(frequent, batches):
        rare_indices = np.flatnonzero(ranks == _RARE_RANK)
        doc_indices = np.searchsorted(words.bounds, rare_indices, "right") - 1
        positions = pa.array(rare_indices - words.bounds[doc_indices], pa.int32())
        occurrences = (
            documents.select(_JOIN_KEYS)
            .take(doc_indices)
            .append_column("position", positions)
        )
        yield occurrences.append_column(
            "word", words.terms.take(words.codes[rare_indices])
        )


def _encode_as_ranks(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as word ranks, shrinking it to a third of its size for the join with rare-word ids."""
    for documents, words, ranks in _rank_words(frequent, batches):
        yield documents.append_column("ranks", encode_varints(ranks, words.bounds))


def _assemble_token_ids(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ranks", 1 << 20):
        ranks, bounds = decode_varints(batch["ranks"])
        frequent_ids = frequent.value["ids"]
        rare_ids = _as_uint32(batch["rare_ids"].flatten())
        ranks[ranks == _RARE_RANK] = len(frequent_ids) + 1 + np.arange(len(rare_ids))
        ids, offsets = to_bytes_and_offsets(
            pa.concat_arrays([frequent_ids, rare_ids]).take(ranks - 1)
        )
        offsets = offsets[bounds]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets) // 4,
                "ids": from_bytes(ids, offsets),
            }
        )


def _as_uint32(varints: pa.Array) -> pa.Array:
    ids, bounds = decode_varints(varints)
    return from_bytes(ids.astype("<u4"), 4 * bounds)


def _decode_token_ids(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    data, bounds = to_bytes_and_offsets(ids)
    if (bounds % 4).any():
        raise ValueError("ids must consist of whole 32-bit numbers")
    text_bytes, offsets = to_bytes_and_offsets(
        pieces.take(np.minimum(np.frombuffer(data, "<u4"), len(pieces) - 1))
    )
    texts = from_bytes(text_bytes, offsets[bounds // 4]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())
