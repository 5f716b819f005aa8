"""Small test corpora. All texts are synthetic, and the edge cases are deliberately malformed."""

import random

from pyspark.sql.functions import create_map, lit

from txnrisk.sources.tables import create_local_dataframe

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "\x00 \x1c\x1f nul",
    "no\N{NO-BREAK SPACE}break \N{EM SPACE} \N{LINE SEPARATOR}\n\x85 \N{IDEOGRAPHIC SPACE} x",
    "\N{ZERO WIDTH NO-BREAK SPACE}Ünï ÇÖDÉ à 漢字かな 🙂🙃 e\N{COMBINING ACUTE ACCENT} 𒀀",
    "  two  spaces   three\n\n\nlines \n it's they'll 12,345.6!? <|endoftext|> <s> ",
]

_SYLLABLES = ["ta", "ren", "mo", "li", "ska", "du", "pe", "nor", "vi", "esh"]
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = [
    "row",
    "id",
    "count",
    "spans",
    "document",
    "digest",
    "kept",
    "block",
    "keys",
    "rank",
    "_slice",
    "a.b",
]


def generate_text(seed, n_words):
    """Generate deterministic synthetic text with twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, n_words, 12)
    )


def make_documents_df(spark, texts, ids=None, langs=None):
    """Build a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    records = zip(
        ids or range(len(texts)), texts, langs or ["en"] * len(texts), strict=True
    )
    rows = [
        (doc_id, text, lang, None, None if text is None else len(text))
        for doc_id, text, lang in records
    ]
    return create_local_dataframe(spark, rows, DOCUMENTS).coalesce(2)


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(create_map(lit(name), lit(1)).alias(name) for name in _CONFLICTING_COLUMNS)
    )


def split_ascii_words(text):
    return (text or "").encode().split()
