import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crmflow.llm.bpe import (
    WORD_TOKENIZER,
    build_codec,
    decode,
    encode,
    encode_texts,
    select_most_frequent,
)
from crmflow.llm.bpe_vocabulary import Vocabulary
from crmflow.llm.frames import read_table
from crmflow.llm.queries import token_digests
from crmflow.llm.transducer import Lexicon, compile_lexicon
from tests.builders import make_df, collect_rows, collect_values
from tests.llm.corpus import generate_prose, make_texts_df, add_conflicting_columns

# Synthetic inputs that exercise each tokenizer rule.
EDGE_CASE_TEXTS = [
    *[
        "",
        " \n",
        "It's 12,345.6 o'CLOCK!!'ll",
        "é é ́x",
        "ΟΔΟΣ İß ǅ",
        "a\x85b\xa0c\x1cd\0",
    ],
    *[
        "<|endoftext|>x<|startoftext|><|ENDOFTEXT|>",
        "<|endoftext|≯",
        "日本語　😀👍🏽 ½²",
    ],
    *[
        "a" * 41,
        "ab" * 3000,
        "!" * 999,
        "".join(random.Random(0).choices("etaoinsh", k=5000)),
    ],
]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def vocabulary(definition):
    return Vocabulary(definition)


@pytest.fixture(scope="module")
def compiled(tmp_path_factory):
    def compile_and_load(entries):
        path = tmp_path_factory.mktemp("lexicon") / "lexicon.bin"
        path.write_bytes(compile_lexicon(entries))
        return Lexicon(str(path))

    return compile_and_load


@pytest.fixture(scope="module")
def specials_only(compiled, vocabulary):
    return compiled(
        {token: [token_id] for token, token_id in vocabulary.special_ids.items()}
    )


def ids_of(tokenizer, texts):
    batch = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in batch]


@settings(max_examples=150)
@given(
    st.dictionaries(st.text("abé", max_size=5), st.lists(st.integers(0, 2), max_size=3))
)
def test_lexicon_lookup_matches_only_compiled_entries(compiled, entries):
    words = [
        *entries,
        *[f"{word}a" for word in entries],
        *[word[:-1] for word in entries],
        "x",
    ]
    found_mask, ids = compiled(entries).look_up(pa.array(words))
    actual = [
        token_ids if is_found else None
        for is_found, token_ids in zip(found_mask, ids.to_pylist())
    ]
    assert actual == [entries.get(word) for word in words]


def test_lexicon_shares_suffix_states(compiled):
    stems = {"walk": 1, "talk": 2, "jump": 3}
    suffixes = {"ed": 7, "ing": 8}
    entries = {
        stem + suffix: [a, b]
        for stem, a in stems.items()
        for suffix, b in suffixes.items()
    }
    # States: 1 initial, 3 each within -alk and -ump, 1 after the stem, 3 within suffixes, 1 final.
    assert compiled(entries).state_count == 12


@settings(max_examples=150)
@given(st.lists(st.text() | st.text("aeht's <|>1.Σ́\t"), min_size=1))
def test_arbitrary_text_encoding_matches_reference_tokenizer(
    tokenizer, vocabulary, specials_only, texts
):
    actual = encode_texts(pa.array(texts), vocabulary, specials_only)
    assert actual.to_pylist() == ids_of(tokenizer, texts)


def test_code_point_classes_match_reference_tokenizer(
    tokenizer, vocabulary, specials_only
):
    texts = [f"a{c}{c}1{c}.{c} '{c}" for c in map(chr, range(0x3100))]
    actual = encode_texts(pa.array(texts), vocabulary, specials_only)
    assert actual.to_pylist() == ids_of(tokenizer, texts)


@settings(max_examples=150)
@given(st.lists(st.text(st.characters(max_codepoint=0x2FF)), min_size=1))
def test_latin_text_encoding_matches_reference_tokenizer(
    tokenizer, vocabulary, specials_only, texts
):
    actual = encode_texts(pa.array(texts), vocabulary, specials_only)
    assert actual.to_pylist() == ids_of(tokenizer, texts)


def test_respects_custom_pretokenizer_pattern(definition, specials_only):
    custom_definition = definition.replace(r"|[\\p{N}]|", r"|[\\p{N}]+|")
    assert custom_definition != definition
    actual = encode_texts(
        pa.array(["In 2024, x86"]), Vocabulary(custom_definition), specials_only
    )
    assert actual.to_pylist() == ids_of(
        Tokenizer.from_str(custom_definition), ["In 2024, x86"]
    )


def test_uses_lexicon_ids_for_known_words(tokenizer, vocabulary, compiled):
    actual = encode_texts(
        pa.array(["Listed unlisted"]), vocabulary, compiled({"listed": [1, 2]})
    )
    assert actual.to_pylist() == [[1, 2, *ids_of(tokenizer, ["unlisted"])[0]]]


@pytest.mark.parametrize(
    ("limit", "words"), [(0, ""), (1, "a"), (2, "a"), (3, "abc"), (9, "abcd")]
)
def test_selects_most_frequent_words_within_limit(spark, limit, words):
    counts_df = make_df(
        spark, "word string, uses long", [("d", 2), ("b", 5), ("a", 9), ("c", 5)]
    )
    assert collect_values(select_most_frequent(counts_df, limit), "word") == list(words)


@pytest.mark.parametrize("lexicon_words", [0, 50])
def test_document_round_trip_matches_reference_tokenizer(
    spark, tokenizer, lexicon_words
):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(1), 100_000),
    ]
    docs_df = add_conflicting_columns(
        make_texts_df(spark, texts), "token_ids", "decoded", "word"
    )
    codec = build_codec(docs_df, lexicon_words=lexicon_words)
    result_df = decode(encode(docs_df, codec), codec)
    assert result_df.columns == docs_df.columns
    assert collect_rows(result_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(ids_of(tokenizer, texts))
    ]


def test_handles_empty_input_and_invalid_token_ids(spark):
    empty_df = make_texts_df(spark, [])
    codec = build_codec(empty_df)
    assert encode(empty_df, codec).count() == 0
    token_ids_df = make_df(
        spark, "token_ids array<int>", [(None,), ([],), ([0, None, -1, 10**6, 1],)]
    )
    assert collect_values(decode(token_ids_df, codec), "decoded") == ["", "", '! "']


def test_rejects_unsupported_tokenizer():
    unsupported_definition = Path(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    ).read_text(encoding="utf-8")
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(unsupported_definition)


def test_sample_corpus_digests_match_reference_tokenizer(spark, sample_dir, tokenizer):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(
        *collect_rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    assert collect_rows(token_digests(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in zip(doc_ids, ids_of(tokenizer, texts), strict=True)
    ]
