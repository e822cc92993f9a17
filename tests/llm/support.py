"""Small synthetic corpora and pure-Python reference implementations for operator tests."""

import itertools
import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñe ßa çé".split()

# Each text covers a different edge case.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\r\x0b\x0c",
    "one",
    "two words",
    "\x00nul\x00 \ufeffmark \uffff",
    "no\u00a0break\u2003space\u0085here\x1c",
    "İSTANBUL ΟΔΟΣ STRAẞE e\u0301 \u212a",
    "😀👩\u200d👩\u200d👧 漢字かな交じり文",
    "a" * 700,
    "ab " * 400,
    "漢" * 300,
]


def prose(num_words: int, seed: int) -> str:
    """Generate random lowercase words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def documents(spark, texts, ids=None) -> DataFrame:
    """Build a DataFrame with `doc_id` and `text` columns."""
    rows = list(zip(itertools.count() if ids is None else ids, texts, strict=False))
    return spark.createDataFrame(rows, "doc_id long, text string")


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    names = """
        id count run runs start bits node kept score predicted n_bytes n_tokens secrets masked key
        ids tokens hash vector digest document greatest component_id join_salt size
    """.split()
    return df.withColumns({name: lit(name) for name in names})
