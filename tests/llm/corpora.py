"""Small test corpora. All text is synthetic."""

import random

from seedcast.operators.bounded import local_frame

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly wh".split(),
    "de": "sch ei ung keit ge ver ä ü ß pf tz ach ber".split(),
    "fr": "eau é è oi que ment ç ier aux eux ê elle vi".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "count",
    "salt",
    "label",
    "score",
    "word",
    "digest",
    "chosen",
    "keep_id",
    "fold",
    "odd.name",
]


def words(seed, n_words, lang="en"):
    rng = random.Random(f"{seed}{lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def prose(seed, n_words=60, lang="en"):
    return " ".join(words(seed, n_words, lang))


def apply_random_edits(tokens, n_edits, rng):
    """Return a copy of `tokens` with `n_edits` random substitutions, deletions or insertions."""
    edited = list(tokens)
    for i in sorted(rng.sample(range(len(edited)), n_edits), reverse=True):
        edited[i : i + 1] = rng.choice(
            [[], [f"x{rng.randrange(10**6)}"], [f"y{rng.randrange(10**6)}", edited[i]]]
        )
    return edited


LONG_TEXT = prose("long", 150_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 !?",
    "  Two  spaces, a\ttab and\r\nlines ",
    "MAÏS İstanbul ΟΔΟΣ ﬁn é     \x00 \x1c",
    "大豆的产量 とうもろこし \U0001f331\U0001f33d",
    "it's <|endoftext|> <s> ~ ~~ a~b",
    "-" * 3000 + " " * 100 + "a" * 3001,
    LONG_TEXT,
]


def documents(spark, rows, n_partitions=3):
    """Build a DataFrame from texts, (doc_id, text) or (doc_id, text, lang) rows, adding columns with conflicting names."""
    rows = [
        (*row, None)[:3] if isinstance(row, tuple) else (i, row, None)
        for i, row in enumerate(rows)
    ]
    df = local_frame(spark, rows, "doc_id bigint, text string, lang string")
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    ).coalesce(n_partitions)


def collect_by_id(df, id_col="doc_id"):
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def collect_doc_ids(df):
    return sorted(
        (row.doc_id for row in df.select("doc_id").collect()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )
