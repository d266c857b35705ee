import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm.token_counts import (
    UNKNOWN,
    build_automaton,
    count_pieces,
    count_tokens,
    read_vocabulary,
)
from tests.llm.samples import collect_by_id, make_documents, generate_text, split_words


def greedy_token_count(vocabulary, word):
    remaining, n_tokens = b" " + word, 0
    while remaining:
        match_length = max(
            (
                n
                for n in range(1, min(len(remaining), 200) + 1)
                if remaining[:n] in vocabulary
            ),
            default=0,
        )
        if not match_length:
            return UNKNOWN
        remaining, n_tokens = remaining[match_length:], n_tokens + 1
    return n_tokens


@settings(deadline=None)
@given(
    st.sets(st.from_regex(rb" ?[abc]{0,5}", fullmatch=True), max_size=25),
    st.from_regex(rb"[abc]{1,20}", fullmatch=True),
)
def test_automaton_matches_greedy_tokenization(vocabulary, word):
    assert count_pieces(build_automaton(vocabulary), word) == greedy_token_count(
        vocabulary, word
    )


def test_wordpiece_handles_continuation_prefixes_and_counts_unknown_words_as_one_token(
    spark, tmp_path
):
    (tmp_path / "vocab.txt").write_text("un\n##aff\n##able\naff\na\n##a\n")
    texts = ["unaffable aff", "able unx", None, " ", "a" * 200_000]
    token_counts = count_tokens(
        make_documents(spark, texts), read_vocabulary(str(tmp_path / "vocab.txt"))
    )
    expected = {
        0: (2, 4, 0),
        1: (2, 2, 2),
        2: (0, 0, 0),
        3: (0, 0, 0),
        4: (1, 200_000, 0),
    }
    assert (
        collect_by_id(token_counts, "n_words", "n_tokens", "n_unknown_words")
        == expected
    )


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.tiktoken", "piece_bpe_32k.model"])
def test_public_vocabularies_tokenize_every_word(spark, file_name):
    vocabulary = set(
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], file_name))
    )
    texts = [
        generate_text(1, 200),
        generate_text(2, 200, "south"),
        "The quick brown fox, 日本語 😀\x00",
    ]
    expected = {
        i: (
            sum(greedy_token_count(vocabulary, w.encode()) for w in split_words(text)),
            0,
        )
        for i, text in enumerate(texts)
    }
    assert (
        collect_by_id(
            count_tokens(make_documents(spark, texts), vocabulary),
            "n_tokens",
            "n_unknown_words",
        )
        == expected
    )


def test_rejects_vocabulary_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="vocabulary"):
        count_tokens(make_documents(spark, ["a"]), [b"x" * 5_000_000])
