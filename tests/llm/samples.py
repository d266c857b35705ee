"""Small test corpora. All texts, words and addresses are synthetic."""

import random
import re

from tests.support import make_df

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
SYLLABLES = {
    "north": "th er an st in ing ed sh".split(),
    "south": "ción ra do ñe las ue mi có".split(),
    "east": "sch ung ei zu keit pf tz ä".split(),
}
# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = (
    "key id count size n words chunk group root pivot shingles weight rate target copies copy_no score lang_pred "
    "n_words n_tokens kept risk host rule verdict n_shingles component_id contaminated record features x_1 "
    "sampling_key log_weight n_chunks_removed fingerprint own place dotted.name word letters hash form other whitened "
    "vector block node tile pivots core n_links"
).split()
INVALID_VECTORS = [None, [1.0, None, 2.0], [float("nan"), 1.0], [1.0, float("-inf")]]


def generate_text(seed, n_words, language="north", line_words=12):
    """Generate lines of synthetic words, about a third of which are short and frequent."""
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    make_word = lambda: "".join(
        rng.choices(syllables, k=1 if rng.random() < 0.35 else rng.randint(2, 4))
    )
    line_starts = range(0, n_words, line_words)
    return "\n".join(
        " ".join(make_word() for _ in range(min(line_words, n_words - start)))
        for start in line_starts
    )


def make_documents(spark, texts, ids=None, lang="north", source="web"):
    """Create a DataFrame with one row per text. ``lang`` and ``source`` accept a scalar or a per-row list."""
    to_list = lambda value: value if isinstance(value, list) else [value] * len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    rows = zip(
        ids or range(len(texts)),
        texts,
        to_list(lang),
        to_list(source),
        lengths,
        strict=True,
    )
    return make_df(spark, list(rows), **DOCUMENT_COLUMNS).repartition(3)


def make_embeddings(spark, vectors, ids=None):
    rows = zip(ids or range(len(vectors)), vectors, strict=True)
    return make_df(
        spark, list(rows), vec_id="bigint", embedding="array<double>"
    ).repartition(3)


def edge_case_documents(spark):
    """Create documents with nulls in every column, blank and very long texts, a duplicate row and a duplicate ID."""
    rows = [
        (1, generate_text(1, 90), "north", "web", 1),
        (1, generate_text(1, 90), "north", "web", 1),
        (2, generate_text(2, 70, "south"), "south", "books", None),
        (2, generate_text(3, 70, "south"), "south", None, 3),
        (None, generate_text(4, 80), None, "web", 4),
        (5, None, None, None, None),
        (6, "", "north", "web", 0),
        (7, " \t\r\n\x0b", "south", "books", 5),
        (8, generate_text(5, 60_000), "north", "web", 6),
        (9, "x" * 300_000, "north", "web", 7),
        (10, "日本語 😀 \x00 12", "east", "web", 8),
    ]
    return make_df(spark, rows, **DOCUMENT_COLUMNS).repartition(2)


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_by_id(df, *columns):
    """Collect ``columns`` into a dict keyed by ``doc_id``, with scalar values for one column and tuples otherwise."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text):
    return (text or "").encode().lower().decode()
