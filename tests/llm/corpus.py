"""Small synthetic corpora and shared test helpers."""

import random
from functools import cache

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """_salt block cell count fingerprint group host ids key label n_tokens node path
    place root row score shard size slot style topic toxic training trusted vector votes""".split()


@cache
def vocabulary(name: str) -> list[str]:
    """Generate a synthetic vocabulary, using the name as the random seed."""
    rng = random.Random(name)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(1500)]


def generate_text(seed: int, n_words: int = 120, language: str = "common") -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    words = vocabulary(language)
    sampled_words = rng.choices(
        words, [1 / (rank + 5) for rank in range(len(words))], k=n_words
    )
    sentences = (
        " ".join(sampled_words[start : start + 11]) for start in range(0, n_words, 11)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


# Covers nulls in each column, blank and very long texts, and duplicate texts, rows and IDs.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "One", "en", "web"),
    (5, "ÉCOLE İstanbul ΟΔΟΣ 漢字 é a\xa0b \x00 \x1f 🙂", "xx", "books"),
    (6, generate_text(6, 60_000), "en", "books"),
    (7, "x" * 50_000, "en", "web"),
    (8, generate_text(8), "en", "web"),
    (8, generate_text(8), "en", "web"),
    (9, generate_text(8), "de", "news"),
    (9, generate_text(9), "de", "news"),
    (None, generate_text(10), "en", "web"),
    (None, None, None, None),
]


def create_documents_df(spark, rows, clashing=False):
    """Create a DataFrame of (doc_id, text[, lang, source]) rows, optionally adding conflicting columns."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, (*row, "en", "web"))) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).coalesce(2)
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df):
    names = (name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns)
    return df.selectExpr("*", *(f"'extra' as `{name}`" for name in names))


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)


def brute_force_components(nodes, has_edge):
    """Map each node to the set of nodes in its connected component by checking all pairs."""
    components = {}
    for start in nodes:
        if start not in components:
            members, stack = {start}, [start]
            while stack:
                node = stack.pop()
                neighbours = {
                    other
                    for other in nodes
                    if other not in members and has_edge(node, other)
                }
                members |= neighbours
                stack += neighbours
            components |= dict.fromkeys(members, members)
    return components
