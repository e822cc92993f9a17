"""Extract main text by scoring DOM nodes with boosted trees, then decoding over the DOM tree."""

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import batched, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, xxhash64

from moodmill.llm.common.batches import Columns, map_text_slices
from moodmill.llm.common.frames import sanitize_text
from moodmill.llm.pages import dom
from moodmill.llm.pages.boosting import BoostedTrees
from moodmill.llm.pages.forest import Forest
from moodmill.llm.pages.layouts import generate_pages

_BLOCK_SEPARATOR = "\n\n"
_TREES, _DEPTH = 70, 6
_PAGE_BATCH_SIZE = 200
# Minimum length at which a block fragment is unlikely to match the main text by coincidence.
_MIN_DISTINCTIVE_CHARS = 20


@cache
def general_extractor(pages: int = 2000, seed: int = 0) -> BoostedTrees:
    """Train an extractor on `pages` synthetic pages from `generate_pages`, for unlabelled crawls."""
    batches = map(
        _build_training_examples, batched(generate_pages(pages, seed), _PAGE_BATCH_SIZE)
    )
    features, labels = map(np.concatenate, zip(*batches, strict=True))
    return BoostedTrees.fit(features, labels, _TREES, _DEPTH)


def fit_extractor(
    labelled: DataFrame,
    max_nodes: int = 200_000,
    html_col: str = "html",
    text_col: str = "text",
) -> BoostedTrees:
    """Train an extractor on pages labelled with their main text (blocks separated by blank lines).

    Executors compute the node features and labels. At most `max_nodes` nodes are sampled by hash.
    """

    def featurize_batch(pages: pa.Array, texts: pa.Array) -> Columns:
        pairs = zip(pages.to_pylist(), texts.to_pylist(), strict=True)
        return [
            [
                np.column_stack(_build_training_examples([pair])).tolist()
                for pair in pairs
            ]
        ]

    input_cols = sanitize_text(html_col), sanitize_text(text_col)
    nodes = map_text_slices(
        labelled, featurize_batch, "nodes array<array<float>>", *input_cols
    )["nodes"]
    nodes_df = labelled.select(explode(nodes).alias("node"))
    sample = (
        nodes_df.orderBy(xxhash64("node"))
        .limit(max_nodes)
        .toArrow()["node"]
        .combine_chunks()
    )
    if not len(sample):
        raise ValueError("no labelled page holds any text")
    training_data = sample.flatten().to_numpy().reshape(len(sample), -1)
    return BoostedTrees.fit(
        training_data[:, :-1].copy(), training_data[:, -1], _TREES, _DEPTH
    )


def extract_main_text(
    pages: DataFrame, trees: BoostedTrees, html_col: str = "html"
) -> DataFrame:
    """Add `text` (the page's main text) and `n_chars` (its length in code points).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line in document order. There is no limit on page length or nesting depth.

    Null pages and pages with no main text yield an empty string. Duplicate rows are preserved,
    empty input yields empty output, and existing columns with these names are overwritten. No
    shuffle is required.
    """

    def extract_batch(html: pa.Array) -> Columns:
        texts = predict_main_texts(trees, html.to_pylist())
        return texts, list(map(len, texts))

    output_cols = map_text_slices(
        pages, extract_batch, "text string, n_chars long", sanitize_text(html_col)
    )
    return pages.withColumns(output_cols)


def predict_main_texts(trees: BoostedTrees, pages: Iterable[str]) -> list[str]:
    """Return the main text of each page. `pages` must not be empty."""
    parsed = list(map(dom.parse, pages))
    forest = Forest(parsed)
    content_masks = np.split(
        forest.decode(trees.log_odds(forest.features())), forest.bounds[1:-1]
    )
    content_nodes = map(compress, parsed, content_masks)
    return [
        _BLOCK_SEPARATOR.join(dom.blocks(nodes).values()) for nodes in content_nodes
    ]


def _build_training_examples(
    labelled: Sequence[tuple[str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for all nodes with text. Nodes containing main text are positive."""
    parsed = [dom.parse(page) for page, _ in labelled]
    is_main = []
    for nodes, (_, main_text) in zip(parsed, labelled, strict=True):
        main_blocks = set(main_text.split(_BLOCK_SEPARATOR))
        page_blocks = dom.blocks(nodes)
        for node in nodes:
            node_text = " ".join(node.text.split())
            is_substring_match = (
                len(node_text) >= _MIN_DISTINCTIVE_CHARS and node_text in main_text
            )
            is_main.append(
                is_substring_match
                or (node_text != "" and page_blocks[node.block] in main_blocks)
            )
    forest = Forest(parsed)
    return forest.features(), forest.holding(np.array(is_main))[forest.has_text]
