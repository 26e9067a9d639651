"""Synthetic documents and vectors, plus helpers for the operators' brute-force reference implementations."""

import random
import re
import struct

from hypothesis import strategies
from pyspark.sql import functions as F

from tillwright.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "ONE",
    "Élan ÉLAN İ ß K",
    "no break space \x00 \x1c\x85 👩‍🔬 漢字",
    "  it's   IT'S, don't...\r\n 12,345 é <|endoftext|> ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    id row band block rank text_key doc_key line key hash_1 numbers n_lines n_shingles component_id score size start
    length ids offset found shard tiebreak vector dimensions n_links kept count _key_hash
""".split() + ["dotted.name"]

edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(
        [
            *"  \n\n\t\r\x0b\x1c\x85  　'',.!*<|>×÷éÉßİΣ́漢1aZ",
            "'s",
            "'ll",
            "<|endoftext|>",
            "word",
        ]
    ),
    max_size=25,
).map("".join)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return text.encode().lower().decode()


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def generate_prose(rng, n_words):
    syllables = "ka lo mi ne ru sta ver ön ti pa the of".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [generate_prose(rng, 1)]
    return " ".join(words)


def generate_mixed_corpus(seed, n_originals=40):
    """Return shuffled (doc_id, text) rows.

    Includes originals, exact and near duplicates, shared passages, edge cases and one very long document.
    """
    rng = random.Random(seed)
    shared_passage = generate_prose(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 30_000),
        "again " * 500,
    ]
    for _ in range(n_originals):
        text = generate_prose(rng, rng.choice([2, 5, 19, 20, 21, 60, 200]))
        texts += [
            apply_random_edits(rng, text, rng.randint(0, 3))
            for _ in range(rng.choice([1, 1, 2, 8]))
        ]
        texts.append(f"{shared_passage}\n{generate_prose(rng, rng.randint(1, 12))}")
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    rng.shuffle(rows)
    return rows


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark, rows):
    """Create a documents DataFrame with extra columns that collide with the operators' internal column names."""
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), "doc_id bigint, text string")
    )


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, list(rows), "vec_id bigint, embedding array<float>, label int"
        )
    )


def reference_connected_components(node_ids, edges):
    """Map each node ID to the minimum ID in its connected component."""
    component_by_node = {node: node for node in node_ids}
    for src, dst in edges:
        low, high = sorted([component_by_node[src], component_by_node[dst]])
        if low != high:
            component_by_node = {
                node: low if component == high else component
                for node, component in component_by_node.items()
            }
    return component_by_node
