"""Helpers for building test documents. All words are synthetic."""

import random

from tillroll.sources.tables import create_small_dataframe

SYLLABLES = {
    "soft": ("la", "mi", "no", "su", "ve", "lo", "ma", "ni"),
    "hard": ("krz", "ght", "pfä", "zck", "brt", "tsch", "ugg"),
    "eastern": ("да", "ко", "жи", "бы", "ще", "лю"),
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row text_hash fingerprint component_id is_first first count score spans lang_pred kept cleaned"
    " n_words n_lines words seed at mask key ids length origin variant stretches common _salt"
    " _other_doc_id _position a.b"
).split()


def words(seed, num_words, language="soft"):
    """Generate a deterministic list of synthetic words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES[language], k=4)) for _ in range(num_words)]


def generate_text(seed, num_words=60, language="soft"):
    """Generate a single line of space-separated synthetic words."""
    return " ".join(words(seed, num_words, language))


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame with three partitions from ``rows``."""
    return create_small_dataframe(spark, list(rows), schema).repartition(3)


def with_conflicting_columns(df):
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with its name as the value."""
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


# Null, empty, blank and very long texts; null, negative and duplicate IDs; exact and near duplicates.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, generate_text("long", 40_000)),
    (5, generate_text("twice")),
    (5, generate_text("twice")),
    (5, generate_text("same id")),
    (6, generate_text("twice")),
    (-7, "\0" * 70 + " 日本語 \U0001f600 É " + generate_text("same id")),
    (None, generate_text("twice")),
    (None, generate_text("no id")),
    (None, None),
]
