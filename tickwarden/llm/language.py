"""Word-level language identification with a linear-chain conditional random field.

A word's features are its prefixes, suffixes and character n-grams, and its entry in a lexicon of
frequent words. Labels exist only at the document level, so training splices short runs of words from
different languages into code-switched sequences, from which the transitions are learned as well.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.batches import (
    to_code_points,
    list_lengths,
    to_list_array,
    map_texts,
    matches_regex,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_offsets,
    split_words,
)
from tickwarden.llm.corpus import WORD_PATTERN, is_sampled
from tickwarden.llm.crf import ChainCrf, Sequences
from tickwarden.operators.selection import top_n_per_key
from tickwarden.workspace import materialize, scratch_space

UNDETERMINED = "und"
MAX_LANGUAGES = 512
HASH_BITS = 17
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
LONGEST_NGRAM, LONGEST_AFFIX = 3, 4
LEXICON_WORDS_PER_LANGUAGE = 2000
PASSAGE_WORDS = 64
MEAN_RUN_WORDS = 10
BATCH_WORDS = 4096
EPOCHS, MIN_STEPS = 2, 60
# Memory budget per slice: text bytes times values stored per word (a few for features, plus more per language).
SLICE_BUDGET = 16 << 20
PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<lang:string,start:int,end:int>>"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose only input is the full, untruncated text.

    Each input row produces one output row, including duplicates. Text that is null or has no letters is
    `und` with score 0, as is all text if the model had no training data.
    """

    languages: tuple[str, ...]
    lexicon: pa.StringArray
    crf: ChainCrf

    def identify(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Predict each document's language, returning the `keep` columns, `lang_pred`, `score` and `segments`.

        `lang_pred` is the language with the highest expected share of the words that contain letters, and
        `score` is that share. `segments` are runs of words with the same most likely language. Their
        offsets count whitespace-delimited words, and `end` is exclusive.
        """
        return map_texts(
            docs,
            self._identify,
            PREDICTION_SCHEMA,
            keep,
            SLICE_BUDGET // (len(self.languages) + 4),
        )

    def _identify(self, texts: pa.StringArray) -> tuple:
        tokens = split_words(texts)
        encoded = tokens.values.dictionary_encode()
        positions = np.flatnonzero(
            matches_regex(encoded.dictionary, r"\pL")[encoded.indices.to_numpy()]
        )
        text_idx = parent_indices(list_lengths(tokens))[positions]
        counts = np.bincount(text_idx, minlength=len(texts))
        vocab = _build_sequences(
            _normalize_words(encoded.dictionary), counts, self.lexicon
        )
        marginals = self.crf.marginals(
            vocab._replace(items=vocab.items[encoded.indices.to_numpy()[positions]])
        )

        names = pa.array([*self.languages, UNDETERMINED])
        shares = np.stack(
            [np.bincount(text_idx, probs, len(texts)) for probs in marginals.T]
        ) / np.maximum(counts, 1)
        is_known = (counts > 0) & (self.languages != (UNDETERMINED,))
        predicted = names.take(
            np.where(is_known, shares.argmax(axis=0), len(self.languages))
        )

        labels = marginals.argmax(axis=1)
        segment_offsets = find_run_offsets(text_idx, labels)
        first = segment_offsets[:-1]
        last = segment_offsets[1:] - 1
        text_starts = tokens.offsets.to_numpy()[text_idx[first]]
        fields = [
            names.take(labels[first]),
            positions[first] - text_starts,
            positions[last] - text_starts + 1,
        ]
        segments = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
        score = np.where(is_known, np.minimum(shares.max(axis=0), 1.0), 0.0)
        return (
            predicted,
            score,
            to_list_array(segments, np.bincount(text_idx[first], minlength=len(texts))),
        )


def fit_language_model(
    docs: DataFrame, passages_per_language: int = 1000, seed: int = 0
) -> LanguageModel:
    """Fit a model on the rows of `docs` (`doc_id`, `text`, `lang`) with a language label and at least one letter.

    Training uses a hash-based sample of at most `passages_per_language` passages of `PASSAGE_WORDS`
    words for each language. Up to `MAX_LANGUAGES` languages are supported.
    """
    with scratch_space(docs.sparkSession):
        passages = _sample_passages(docs, passages_per_language, seed).toArrow()
    passages = passages.sort_by([("lang", "ascending"), ("draw", "ascending")])
    languages = tuple(passages["lang"].unique().to_pylist()) or (UNDETERMINED,)
    words = _normalize_words(
        pc.list_flatten(passages["words"]).cast(pa.string()).combine_chunks()
    )
    labels = pc.index_in(passages["lang"], pa.array(languages)).to_numpy()
    labels = np.repeat(labels, pc.list_value_length(passages["words"]).to_numpy())

    frequent_words = [
        _get_frequent_words(words.filter(labels == language))
        for language in range(len(languages))
    ]
    lexicon = pa.concat_arrays(frequent_words).unique()
    batches = [
        (_build_sequences(words.take(indices), lengths, lexicon), labels[indices])
        for indices, lengths in _code_switched_batches(len(words), seed)
    ]
    crf = ChainCrf.fit(
        batches,
        len(languages),
        (1 << HASH_BITS) + len(lexicon),
        max(MIN_STEPS, EPOCHS * len(batches)),
    )
    return LanguageModel(languages, lexicon, crf)


def _sample_passages(docs: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Per language, sample about `sample_size` documents, split them fully into passages and keep `sample_size`."""
    valid_docs = docs.select("doc_id", "lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample = _downsample_by_language(
        valid_docs.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id")), sample_size
    ).distinct()
    sample = sample.select(
        "lang",
        "lot",
        F.regexp_extract_all(F.make_valid_utf8("text"), F.lit(WORD_PATTERN), 0).alias(
            "all"
        ),
    )
    split_sql = f"transform(sequence(1, size(all), {PASSAGE_WORDS}), start -> slice(all, start, {PASSAGE_WORDS}))"
    passages = sample.selectExpr(
        "lang", "lot", f"posexplode({split_sql}) AS (number, words)"
    )
    passages = materialize(
        passages.withColumn("lot", F.xxhash64("lot", "number", "words"))
    )
    return top_n_per_key(
        _downsample_by_language(passages, sample_size),
        ["lang"],
        ["lot"],
        sample_size,
        "draw",
    )


def _downsample_by_language(df: DataFrame, sample_size: int) -> DataFrame:
    """Keep slightly more than `sample_size` rows per language, by the hash in `lot`, without shuffling the rows."""
    counts = df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    count_by_language = F.create_map(
        *(F.lit(value) for row in counts for value in row)
    ).cast("map<string,bigint>")
    return df.filter(is_sampled("lot", count_by_language[F.col("lang")], sample_size))


def _code_switched_batches(
    num_words: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shuffle random-length runs of the sampled words, yielding word indices and sequence lengths per batch."""
    rng = np.random.default_rng(seed)
    run_ids = np.cumsum(rng.random(num_words) < 1 / MEAN_RUN_WORDS)
    order = np.argsort(rng.permutation(num_words + 1)[run_ids], kind="stable")
    for start in range(0, num_words, BATCH_WORDS):
        indices = order[start : start + BATCH_WORDS]
        yield indices, np.bincount(np.arange(len(indices)) // PASSAGE_WORDS)


def _normalize_words(words: pa.StringArray) -> pa.StringArray:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")


def _get_frequent_words(words: pa.StringArray) -> pa.StringArray:
    vocab, counts = words.value_counts().flatten()
    counts = counts.to_numpy()
    return vocab.take(
        np.argsort(-counts, kind="stable")[
            : min(LEXICON_WORDS_PER_LANGUAGE, (counts > 1).sum())
        ]
    )


def _build_sequences(
    words: pa.StringArray, lengths: np.ndarray, lexicon: pa.StringArray
) -> Sequences:
    """Dictionary-encode the words and extract their features. Words are padded with spaces to mark affixes."""
    encoded = words.dictionary_encode()
    lexicon_idx = pc.index_in(encoded.dictionary, lexicon).fill_null(-1).to_numpy()
    word_ids = [np.flatnonzero(lexicon_idx >= 0)]
    features = [lexicon_idx[lexicon_idx >= 0] + (1 << HASH_BITS)]

    code_points, word_lengths = to_code_points(
        pc.binary_join_element_wise("", encoded.dictionary, "", " ")
    )
    char_to_word = parent_indices(word_lengths)
    is_first = concat_ranges(0, word_lengths) == 0
    remaining = lengths_to_offsets(word_lengths)[1:][char_to_word] - np.arange(
        len(code_points)
    )
    hashes = np.zeros(len(code_points), np.uint32)
    for size in range(1, LONGEST_AFFIX + 2):
        hashes = (
            hashes ^ hashes >> 15 ^ np.roll(code_points, 1 - size)
        ) * HASH_MULTIPLIER
        starts = np.flatnonzero(
            (remaining >= size)
            & (is_first | (remaining == size) | (size <= LONGEST_NGRAM))
        )
        word_ids.append(char_to_word[starts])
        features.append(hashes[starts] >> 32 - HASH_BITS)
    return Sequences(
        encoded.indices.to_numpy(),
        lengths,
        np.concatenate(word_ids),
        np.concatenate(features, dtype=int),
    )
