"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support import table

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu äl ño ç".split()


def make_random_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_random_text(seed, n_words):
    return " ".join(make_random_words(seed, n_words)) + "."


def edited(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for word in make_random_words(seed, n_edits):
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def documents(spark, rows, n_partitions=3):
    return table(spark, "doc_id long, text string", rows).repartition(n_partitions)


# Covers nulls, blanks, a duplicate row, an id with conflicting texts, null ids and a very long text.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, make_random_text(4, 60)),
    (4, make_random_text(4, 60)),
    (5, make_random_text(5, 50)),
    (5, make_random_text(55, 50)),
    (None, make_random_text(6, 70)),
    (None, make_random_text(5, 50)),
    (None, None),
    (-7, "Ünï cödé 😀   İ ΑΣ\x00 " + make_random_text(7, 45)),
    (8, "\n".join(make_random_text(800 + line, 50) for line in range(2000))),
]


def with_conflicting_columns(docs, *output_cols):
    """Add columns whose names collide with the operators' internal columns and ``output_cols``."""
    internal_cols = (
        "row",
        "id",
        "digest",
        "found",
        "node",
        "label",
        "group",
        "count",
        "odd.name",
    )
    return docs.withColumns(
        {name: lit("mine") for name in (*internal_cols, *output_cols)}
    )


def assert_passes_columns_through(result, *output_cols):
    assert len(set(map(str.lower, result.columns))) == len(result.columns)
    for row in result.drop("text").collect():
        assert row["row"] == row["id"] == row["label"] == row["odd.name"] == "mine"
        assert all(row[name] != "mine" for name in output_cols)


def embeddings(spark, rows, n_partitions=3):
    return table(spark, "vec_id long, embedding array<double>", rows).repartition(
        n_partitions
    )


# Invalid for every operator: null vectors and vectors with null or non-finite elements.
INVALID_VECTORS = [
    (-1, None),
    (-2, [0.5, None, 0.5, 0.5]),
    (-3, [0.5, float("nan"), 0.5, 0.5]),
    (-4, [float("inf"), 0.5, 0.5, 0.5]),
    (-5, [0.5, 0.5, 0.5, float("-inf")]),
    (-6, [None] * 4),
]
