"""BPE encoding backed by a finite-state transducer lexicon, and decoding.

A single pass counts the words in the corpus. The most frequent words are BPE-encoded once and compiled,
with their token IDs, into a minimal transducer that every worker memory-maps. Encoding looks words up in
the transducer and runs BPE merges only on misses, so the lexicon affects performance but never the result.

Token IDs are packed as little-endian unsigned 32-bit integers, the format that trainers read:
`numpy.frombuffer(row.ids, "<u4")`.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.batches import (
    concat_lists,
    list_lengths,
    map_texts,
    lengths_to_offsets,
    get_byte_buffers,
    split_words,
    iter_text_slices,
    sanitize_utf8,
)
from tickwarden.llm.transducer import Transducer, compile_transducer
from tickwarden.llm.vocabulary import SHORT_WORD_BYTES, Vocabulary
from tickwarden.sinks.folder import Folder
from tickwarden.workspace import materialize, new_scratch_path, scratch_space

TOKEN_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class LexiconCodec:
    """BPE codec that matches the `tokenizers` library exactly, without adding or skipping special tokens.

    Each input row produces one output row, including duplicates. Null or blank text has no token IDs and
    decodes to an empty string. Texts and words are never truncated.
    """

    vocabulary: Vocabulary
    lexicon_file: str

    def encode(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Tokenize `text`, returning the `keep` columns, `n_tokens` and the packed `ids`."""

        def encode_batch(texts: pa.StringArray) -> tuple:
            ids = self._encode(texts)
            return list_lengths(ids), _pack_token_ids(ids)

        return map_texts(docs, encode_batch, "n_tokens bigint, ids binary", keep)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add `decoded`, the space-joined tokens of `ids`. Null is treated as empty and unknown IDs are skipped."""

        def decode_batch(ids: pa.Array) -> pa.Array:
            return self._decode(ids.cast(pa.binary()).fill_null(b""))

        return encoded_df.withColumn(
            "decoded", F.arrow_udf(decode_batch, "string")("ids")
        )

    def round_trip(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the result of `encode` followed by `decode`, using one Python worker per task instead of two."""

        def round_trip_batch(texts: pa.StringArray) -> tuple:
            ids = self._encode(texts)
            packed = _pack_token_ids(ids)
            return list_lengths(ids), packed, self._decode(packed)

        return map_texts(
            docs, round_trip_batch, "n_tokens bigint, ids binary, decoded string", keep
        )

    def _encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each distinct whitespace-delimited chunk and word only once, since no token spans whitespace."""
        chunks = split_words(texts)
        chunk_codes = chunks.values.dictionary_encode()
        words = self.vocabulary.words_of(chunk_codes.dictionary)
        word_codes = words.values.dictionary_encode()

        is_hit, hit_ids = Transducer.mapped(
            SparkFiles.get(self.lexicon_file)
        ).translate(word_codes.dictionary)
        hits_then_misses = pa.concat_arrays(
            [hit_ids, self.vocabulary.merge(word_codes.dictionary.filter(~is_hit))]
        )
        word_ids = hits_then_misses.take(
            np.where(is_hit, np.cumsum(is_hit), is_hit.sum() + np.cumsum(~is_hit)) - 1
        )

        chunk_ids = concat_lists(word_ids.take(word_codes.indices), words.offsets)
        return concat_lists(chunk_ids.take(chunk_codes.indices), chunks.offsets)

    def _decode(self, packed: pa.BinaryArray) -> pa.StringArray:
        data, offsets = get_byte_buffers(packed)
        ids = data.view(TOKEN_ID_DTYPE)
        tokens = self.vocabulary.tokens.take(
            pa.array(ids, mask=ids >= len(self.vocabulary.tokens))
        )
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets // TOKEN_ID_DTYPE.itemsize
        ]
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens.drop_null()),
            " ",
        )


def compile_codec(
    docs: DataFrame, tokenizer_path: str, max_lexicon_words: int = 1 << 17
) -> LexiconCodec:
    """Build a codec whose lexicon holds up to `max_lexicon_words` of the most frequent words in `docs.text`."""
    spark = docs.sparkSession
    vocabulary = Vocabulary(tokenizer_path)
    with scratch_space(spark):
        words = _get_frequent_words(count_words(docs, vocabulary), max_lexicon_words)
    fst_bytes = compile_transducer(
        (word.as_py(), ids.as_py()) for word, ids in zip(words, vocabulary.merge(words))
    )
    folder = Folder(spark, new_scratch_path(spark, "lexicon"))
    file_name = f"{uuid.uuid4().hex}.lexicon"
    folder.create_file(file_name, fst_bytes)
    # Spark distributes a local copy for each executor to memory-map, including executors that start later.
    spark.sparkContext.addFile(folder.child(file_name))
    return LexiconCodec(vocabulary, file_name)


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pre-tokenize `docs.text` with the vocabulary and return each `word` with its frequency in `uses`."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_text_slices(batches):
            chunks, chunk_counts = split_words(texts).values.value_counts().flatten()
            words = vocabulary.words_of(chunks)
            codes = words.values.dictionary_encode()
            word_counts = np.bincount(
                codes.indices.to_numpy(),
                np.repeat(chunk_counts.to_numpy(), list_lengths(words)),
            )
            yield pa.record_batch(
                {"word": codes.dictionary, "uses": word_counts.astype(np.int64)}
            )

    partial_counts_df = sanitize_utf8(docs).mapInArrow(
        count_batch_words, "word string, uses bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))


def _get_frequent_words(counts_df: DataFrame, limit: int) -> pa.StringArray:
    """Return the short, repeated words above the lowest frequency cutoff that keeps at most `limit` words.

    The cutoff comes from a frequency histogram, which avoids sorting or collecting all words in the corpus.
    """
    counts_df = materialize(
        counts_df.filter(f"uses > 1 AND octet_length(word) <= {SHORT_WORD_BYTES}")
    )
    histogram = (
        counts_df.groupBy("uses")
        .count()
        .orderBy(F.desc("uses"))
        .limit(limit + 1)
        .toArrow()
    )
    excluded_frequencies = histogram["uses"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    frequent_words = counts_df.filter(
        F.col("uses") > int(excluded_frequencies.max(initial=0))
    ).toArrow()
    return frequent_words["word"].cast(pa.string()).combine_chunks()


def _pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    offsets = pc.multiply_checked(
        ids.offsets, pa.scalar(TOKEN_ID_DTYPE.itemsize, pa.int32())
    )
    data = pa.py_buffer(ids.values.to_numpy().astype(TOKEN_ID_DTYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets.buffers()[1], data]
    )
