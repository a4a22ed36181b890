"""A word-level BPE vocabulary that pre-tokenizes text into words and encodes them with exact BPE merges."""

import heapq
import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from tickwarden.llm.batches import (
    to_list_array,
    matches_regex,
    get_byte_buffers,
    split_words,
)

# Merges are vectorized for words of up to this many bytes. Longer words use a heap to stay near linear time.
SHORT_WORD_BYTES = 48
# Printable Latin-1 is already in NFC, and its case mappings and character classes are stable across Unicode versions.
BEYOND_LATIN_1 = "[^!-~¡-ÿ]"
# Bytes that map to themselves in the byte-level alphabet. The rest map to code points starting at 256.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
PREPROCESSING_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]


class Vocabulary:
    """A BPE vocabulary loaded from a `tokenizers` JSON file.

    The tokenizer must lowercase text, drop whitespace and use an end-of-word suffix.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        steps += (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (
            [step["type"] for step in steps] != PREPROCESSING_STEPS
            or spec["decoder"]
            or not model.get("end_of_word_suffix")
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE vocabulary with word ends"
            )

        self._word_pattern = steps[PREPROCESSING_STEPS.index("Split")]["pattern"][
            "Regex"
        ]
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(
            Regex(self._word_pattern), "removed", invert=True
        )
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special_pattern = "|".join(map(re.escape, self._special_ids)) or r"\b\B"

        token_to_id = model["vocab"] | self._special_ids
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        remapped_bytes = [byte for byte in range(256) if byte not in VISIBLE_BYTES]
        alphabet = [
            chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
            for byte in range(256)
        ]
        self._inner_ids = np.array([token_to_id[char] for char in alphabet])
        self._last_ids = np.array(
            [token_to_id[char + model["end_of_word_suffix"]] for char in alphabet]
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            dtype="int64",
        )
        self._merged_ids = np.array(
            [token_to_id[left + right] for left, right in merges], np.int64
        )

    def words_of(self, chunks: pa.StringArray) -> pa.ListArray:
        """Normalize text chunks that contain no ASCII whitespace, and split them into words and special tokens."""
        delimited = pc.replace_substring_regex(
            pc.utf8_lower(chunks), self._word_pattern, r"\0 "
        )
        needs_fallback = pa.array(
            matches_regex(chunks, f"{BEYOND_LATIN_1}|{self._special_pattern}")
        )
        replacements = [
            " ".join(self._unusual_words(chunk))
            for chunk in chunks.filter(needs_fallback).to_pylist()
        ]
        return split_words(
            pc.replace_with_mask(
                delimited, needs_fallback, pa.array(replacements, pa.string())
            )
        )

    def merge(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word's bytes as token ids by repeatedly merging the lowest-rank pair, leftmost first."""
        data, offsets = get_byte_buffers(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._last_ids[data[offsets[1:] - 1]]
        for token, token_id in self._special_ids.items():
            is_special = pc.equal(words, token).to_numpy(zero_copy_only=False)
            symbols[starts[is_special]], lengths[is_special] = token_id, 1

        parts = self._merge_short_words(symbols, starts, lengths)
        long_word_indices = np.flatnonzero(lengths > SHORT_WORD_BYTES)
        ranks = (
            {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
            if len(long_word_indices)
            else {}
        )
        for word_idx in long_word_indices:
            ids = self._merge_long_word(
                symbols[offsets[word_idx] : offsets[word_idx + 1]].tolist(), ranks
            )
            parts.append((np.full(len(ids), word_idx), ids))
        word_indices, ids = map(np.concatenate, zip(*parts))
        ordered_ids = ids[np.argsort(word_indices, kind="stable")].astype(np.int32)
        return to_list_array(
            ordered_ids, np.bincount(word_indices, minlength=len(words))
        )

    def _unusual_words(self, chunk: str) -> list[str]:
        """Pre-tokenize a chunk with `tokenizers`, since results outside Latin-1 depend on its Unicode tables."""
        words = []
        for part in re.split(f"({self._special_pattern})", chunk):
            if part in self._special_ids:
                words.append(part)
            else:
                words += [
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                ]
        return words

    def _merge_short_words(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> list[tuple]:
        """Batch words of equal length into a matrix. After each merge, a word moves to the next shorter batch."""
        results = []
        word_indices = np.empty(0, np.int64)
        rows = np.empty((0, SHORT_WORD_BYTES), np.int64)
        for length in range(SHORT_WORD_BYTES, 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            word_indices = np.concatenate([word_indices, new_indices])
            rows = np.concatenate(
                [rows, symbols[starts[new_indices, None] + np.arange(length)]]
            )
            if length == 1:
                break
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            ranks = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # Pairs without a merge rule have rank -1, which sorts last when viewed as unsigned.
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            best_ranks = ranks[np.arange(len(rows)), merge_pos]
            done = best_ranks < 0
            results.append((np.repeat(word_indices[done], length), rows[done].ravel()))
            word_indices = word_indices[~done]
            rows = rows[~done]
            merge_pos = merge_pos[~done]
            rows = np.where(
                np.arange(length - 1) < merge_pos[:, None], rows[:, :-1], rows[:, 1:]
            )
            rows[np.arange(len(rows)), merge_pos] = self._merged_ids[best_ranks[~done]]
        return [*results, (word_indices, rows.ravel())]

    def _merge_long_word(
        self, symbols: list[int | None], ranks: dict[int, int]
    ) -> list[int]:
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or symbols[left] is None or next_pos[left] == end:
                return None
            return ranks.get(symbols[left] << 32 | symbols[next_pos[left]])

        heap = sorted(
            (rank, left)
            for left in range(end)
            if (rank := get_pair_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) != rank:
                continue
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged_ids[rank]), None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if (rank := get_pair_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol is not None]
