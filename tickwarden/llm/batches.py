"""Executor-side Arrow and NumPy helpers. Ragged arrays are stored as flat values plus lengths or offsets."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.StringArray], Sequence],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to `text`, returning the `keep` columns followed by the computed `schema` columns for each row.

    `func` receives whole texts in batches of about `slice_bytes`, with nulls replaced by empty strings. A
    computed column replaces a `keep` column of the same name. No shuffle is required.
    """
    computed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(computed_schema)
    keep_cols = [name for name in keep if name.lower() not in computed_schema.names]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, slice_bytes):
            computed = pa.record_batch(list(func(texts)), schema=arrow_schema)
            yield pa.record_batch(
                [*batch.select(keep_cols).columns, *computed.columns],
                names=[*keep_cols, *arrow_schema.names],
            )

    input_df = sanitize_utf8(docs, [name for name in keep_cols if name != "text"])
    return input_df.mapInArrow(
        map_batches,
        StructType([*(input_df.schema[name] for name in keep_cols), *computed_schema]),
    )


def sanitize_utf8(docs: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Select `keep_cols` and `text`, replacing invalid UTF-8 in `text` with the Unicode replacement character."""
    return docs.select(
        *keep_cols, F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield batch slices and their texts (nulls as ''). A slice exceeds `slice_bytes` by at most one text."""
    for batch in batches:
        texts = batch["text"].cast(pa.string()).fill_null("")
        starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        for start, end in iter_runs(starts // slice_bytes):
            yield batch[start:end], texts[start:end]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. Input must be sorted by the integer columns `keys`."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_run_offsets(
            *(combined[key].to_numpy() for key in keys)
        )[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def split_words(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def get_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer (zero-copy) and offsets of a string or binary array without nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, strings.offset * 4)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the length of each string."""
    text = str(get_byte_buffers(strings)[0], "utf-8")
    return (
        np.frombuffer(text.encode("utf-32-le"), "<u4"),
        pc.utf8_length(strings).to_numpy(),
    )


def matches_regex(strings: pa.StringArray, pattern: str) -> np.ndarray:
    """Return a boolean mask of the strings that contain a match for an RE2 pattern."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def to_list_array(values, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concat_lists(lists: pa.ListArray, offsets) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return np.diff(lists.offsets.to_numpy())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def iter_runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, end) offsets of each run of consecutive rows with equal keys."""
    return pairwise(find_run_offsets(*keys).tolist())


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
