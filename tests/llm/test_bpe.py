import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
)
from tests.support import data_dir, sorted_rows
from tickwarden.llm.bpe import compile_codec, count_words
from tickwarden.llm.queries import (
    WORD_TOKENIZER,
    bpe_round_trip,
    resolve_tokenizer_path,
)
from tickwarden.llm.transducer import Transducer, compile_transducer
from tickwarden.llm.vocabulary import Vocabulary

HARD_TEXTS = [
    "It's we'LL've !'s 'tis 3.14 ½²",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> e<|endoftext|>\u0301",
    "ΟΔΟΣ İstanbul ẞ ǅ e\u0301 \u0301a 한국어 \u1100\u1161 \u212b",
    "no\u00a0break\u2003em\u0085next\u200bzero\x1cfile\u180e \u3000",
    "".join(map(chr, range(0x300))),
    " ".join(
        f"a{chr(code_point)}B{chr(code_point)}1"
        for code_point in range(0x21, 0x3000, 3)
    ),
    "a" * 47 + " " + "a" * 48 + " " + "a" * 49 + " " + "theredonation" * 20_000,
    generate_text(1, 200_000),
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize("lexicon_words", [0, 50, 100_000])
def test_round_trip_matches_reference_tokenizer_for_any_lexicon_size(
    spark, library, lexicon_words
):
    texts = [*EDGE_CASE_TEXTS, *HARD_TEXTS]
    docs = documents(spark, texts)
    result = collect_by_id(
        compile_codec(
            docs, resolve_tokenizer_path(WORD_TOKENIZER), lexicon_words
        ).round_trip(docs)
    )
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(result[doc_id]["ids"], "<u4").tolist() == ids
        assert result[doc_id]["n_tokens"] == len(ids)
        assert result[doc_id]["decoded"] == library.decode(
            ids, skip_special_tokens=False
        )


def test_sample_document_digests_match_reference_tokenizer(spark, library):
    result = collect_by_id(bpe_round_trip(spark, data_dir("sf0.001")))
    docs = pq.read_table(f"{data_dir('sf0.001')}/documents.parquet").to_pylist()
    assert len(result) == len(docs)
    for doc in docs:
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (
            result[doc["doc_id"]]["ids_sha256"]
            == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        )
        assert (
            result[doc["doc_id"]]["decoded_sha256"]
            == hashlib.sha256(decoded.encode()).hexdigest()
        )


def test_codec_handles_empty_corpus_duplicate_rows_and_invalid_ids(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["Hello, World"])
    codec = compile_codec(empty_df, resolve_tokenizer_path(WORD_TOKENIZER))
    assert codec.round_trip(empty_df).isEmpty()
    assert (
        sorted_rows(codec.decode(codec.encode(docs.union(docs))), "decoded")
        == [("hello</w> ,</w> world</w>",)] * 2
    )
    invalid_ids_df = table(
        spark,
        [(None,), (np.array([0, 4_000_000_000, 1], "<u4").tobytes(),)],
        "ids binary",
    )
    assert sorted_rows(codec.decode(invalid_ids_df), "decoded") == [("",), ('! "',)]


def test_counts_words_across_documents(spark, vocabulary):
    counts_df = count_words(
        documents(spark, ["The cat, the hat.", None, "THE end."]), vocabulary
    )
    assert dict(sorted_rows(counts_df)) == {
        "the": 3,
        ".": 2,
        ",": 1,
        "cat": 1,
        "hat": 1,
        "end": 1,
    }


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(resolve_tokenizer_path("byte_bpe_50k.json"))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aeinrst", min_size=1, max_size=70) | st.text(min_size=1), max_size=8
    )
)
def test_pretokenization_and_merges_match_reference_tokenizer(
    library, vocabulary, texts
):
    chunks = [chunk.decode() for text in texts for chunk in text.encode().split()]
    ids = vocabulary.merge(
        vocabulary.words_of(pa.array(chunks, pa.string())).flatten()
    ).flatten()
    assert (
        ids.to_pylist() == library.encode(" ".join(texts), add_special_tokens=False).ids
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 3), max_size=4)
    ),
    st.lists(st.text("abé")),
)
def test_transducer_matches_lexicon_lookup(lexicon, extra_words):
    words = [*extra_words, *lexicon]
    is_known, ids = Transducer(compile_transducer(lexicon.items())).translate(
        pa.array(words, pa.string())
    )
    assert is_known.tolist() == [word in lexicon for word in words]
    assert ids.to_pylist() == [lexicon[word] for word in words if word in lexicon]


def test_words_with_different_ids_share_suffix_states():
    stems = {"talk": [1], "walk": [2]}
    suffixes = {"": [], "ed": [8], "ing": [9]}
    lexicon = {
        stem + suffix: stems[stem] + suffixes[suffix]
        for stem in stems
        for suffix in suffixes
    }
    # Expected states: initial, four for "?alk", one each for "e", "i" and "in", pre-final and final.
    assert Transducer(compile_transducer(lexicon.items())).states == 10
