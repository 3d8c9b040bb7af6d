"""Small test corpora and reference implementations. All texts and vectors are synthetic."""

import random

import numpy as np

from shelfspark.sources.tables import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [np.nan] * 16,
    [-np.inf] + [1.0] * 15,
]
SYLLABLES = {
    "en": "th ing er wh ly ed".split(),
    "de": "sch ung ei tz keit ü".split(),
    "ru": "ст но ва ли ка ый".split(),
}


def generate_text(seed, n_words, lang="en"):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["."] + [""] * 9) for word in words)


def make_texts_df(spark, rows, **extra_columns):
    """Create a DataFrame of (doc_id, text) rows, with extra constant string columns."""
    df = create_small_df(spark, rows, "doc_id long, text string")
    return df.selectExpr(
        "*", *(f"'{value}' AS {name}" for name, value in extra_columns.items())
    )


def make_embeddings_df(spark, rows):
    """Create a (vec_id, embedding, label) DataFrame, plus columns that clash with internal ones."""
    rows = [
        (key, v.tolist() if isinstance(v, np.ndarray) else v, label)
        for key, v, label in rows
    ]
    df = create_small_df(spark, rows, "vec_id long, embedding array<double>, label int")
    internal_columns = ("cell", "score", "rank", "pivots", "n_links", "original")
    return df.selectExpr("*", *(f"'x' AS {name}" for name in internal_columns))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
