"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

import pyarrow.parquet as pq

from tests.helpers import frame

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' internal columns.
COLLIDING_COLUMN_NAMES = [
    "doc",
    "key",
    "Pos",
    "rank",
    "size",
    "first",
    "count",
    "_found",
    "_value",
    "_runs",
    "_key",
    "a.b",
]


class TextGenerator:
    """Generate random text with a few frequent stop words. Output is deterministic for a given seed."""

    def __init__(self, seed=0):
        self.rng = random.Random(seed)
        self.common = "the of and a to in is".split()

    def word(self):
        if self.rng.random() < 0.3:
            return self.rng.choice(self.common)
        return "".join(
            self.rng.choices(string.ascii_lowercase + "é", k=self.rng.randint(3, 10))
        )

    def words(self, count):
        return " ".join(self.word() for _ in range(count))

    def prose(self, n_sentences):
        sentences = (
            f"{self.words(self.rng.randint(4, 18)).capitalize()}."
            for _ in range(n_sentences)
        )
        return "".join(
            sentence + self.rng.choice("    \n") for sentence in sentences
        ).strip()

    def edited(self, text, *positions):
        """Return ``text`` with the words at the given positions replaced by random tokens."""
        words = text.split(" ")
        for position in positions:
            words[position] = f"edit{self.rng.randrange(10**9)}"
        return " ".join(words)


def documents(spark, rows):
    return frame(spark, DOCUMENT_SCHEMA, rows)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    )


def assert_input_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMN_NAMES
    )


def stored(folder, table, key_col, value_col):
    """Read a sample table into a dict mapping ``key_col`` to ``value_col``, sorted by key."""
    return {
        row[key_col]: row[value_col]
        for row in pq.read_table(f"{folder}/{table}.parquet")
        .sort_by(key_col)
        .to_pylist()
    }
