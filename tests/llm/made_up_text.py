"""Text generators and helpers for the tests. All text is synthetic."""

import random
import re

from txrisk.sources.tables import create_small_table

SYLLABLES = "ka lo mi ren tu vas po lin de sha ör né".split()

# Column names that the operators use internally and that could collide with a caller's columns.
CONFLICTING_COLUMNS = (
    "_row",
    "_slice",
    "_salt",
    "_fields",
    "key",
    "features",
    "found",
    "version",
    "lines",
    "digest",
    "a.b",
)


def random_words(seed, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def text(seed, count: int) -> str:
    return " ".join(random_words(seed, count))


def mutate_words(words: list[str], seed, n_edits: int) -> str:
    mutated = list(words)
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        mutated[index] = f"edit{seed}x{index}"
    return " ".join(mutated)


def split_words(content: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (content or "").encode().lower().decode())


def create_documents_df(spark, rows):
    return create_small_table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS])


def preserves_conflicting_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def reference_connected_components(node_ids, edges) -> dict:
    labels = {node: node for node in node_ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
