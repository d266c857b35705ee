import random
import re

import pytest

from hashmark.llm import decontamination
from hashmark.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.samples import collect_by_id, make_documents, fold, generate_text
from tests.support import make_df


def normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def brute_force_contamination(text, items):
    words = normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = normalized_words(item_text)
        for ngram in (
            item_words[i : i + 10]
            for i in range(max(len(item_words) - 9, 1) if item_words else 0)
        ):
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions),
    )


def make_benchmark(spark, items):
    return make_df(spark, items, item_id="bigint", text="string")


@pytest.mark.parametrize("bitmap_bits", [64, 1 << 20])
def test_hits_match_brute_force_even_with_saturated_bitmap(
    spark, like_a_large_table, monkeypatch, bitmap_bits
):
    monkeypatch.setattr(decontamination, "BITMAP_BITS", bitmap_bits)
    rng = random.Random(5)
    items = [(i, generate_text(i, n)) for i, n in enumerate([40, 25, 10, 9, 4, 3])]
    items += [
        (10, "Zebra"),
        (11, "é-2"),
        (12, "la " * 12),
        (13, None),
        (14, "?!"),
        (None, "no name here"),
    ]
    items += [items[0], (2, generate_text(50, 15)), (20, items[1][1])]

    def sample_excerpt():
        words = (rng.choice(items)[1] or "").split()
        start = rng.choice([0, rng.randrange(len(words) + 1)])
        return rng.choice([" ", ", ", "\n"]).join(
            words[start : start + rng.choice([9, 10, 14, 50])]
        )

    make_fragment = lambda i: rng.choice(
        [sample_excerpt(), sample_excerpt().upper(), generate_text(100 + i, 7)]
    )
    texts = [" ".join(make_fragment(i) for _ in range(i % 4)) for i in range(120)]
    texts += [None, "la " * 9, "la " * 25, "É 2 zebras"]
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    expected = {
        i: brute_force_contamination(text, items) for i, text in enumerate(texts)
    }
    assert (
        collect_by_id(result_df, "n_words", "hit_words", "item_ids", "contaminated")
        == expected
    )


def test_drops_rows_by_text_not_id(spark):
    item = generate_text(1, 12)
    docs_df = make_documents(
        spark, [item, item, "clean", f"before {item}", None], ids=[1, 1, 1, None, 2]
    )
    assert collect_by_id(
        drop_contaminated(docs_df, make_benchmark(spark, [(0, item)])), "text"
    ) == {1: "clean", 2: None}
    assert drop_contaminated(docs_df, make_benchmark(spark, [])).count() == 5
