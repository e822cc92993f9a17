"""Array representation of a batch of DOM trees, with node features and tree-constrained decoding."""

import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np

from moodmill.llm.common.arrays import sizes_to_offsets
from moodmill.llm.pages.dom import TEXT, Cue, Node

# Tags grouped by their structural role in a page.
_TAG_GROUPS = [
    TEXT,
    "h1",
    "h2 h3 h4 h5 h6",
    "p",
    "blockquote pre figure figcaption",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tr td th caption",
    "div section",
    "article main",
    "nav aside footer",
]
# Phrases that are common in short boilerplate text around an article.
BOILERPLATE_PHRASES = """
    © copyright reserved cookies privacy advertisement sponsored subscribe newsletter comments reply
    related
""".split()

_BOILERPLATE_PATTERN = re.compile("|".join(BOILERPLATE_PHRASES))
_SHORT_TEXT = 300
_GROUP_BY_TAG = {
    tag: group_id for group_id, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_BOILERPLATE_CUES = int(~(Cue.CONTENT | Cue.HEADER))


class Forest:
    """Parsed pages concatenated in preorder. The subtree of node `i` spans `[i, _ends[i])`."""

    def __init__(self, pages: Sequence[list[Node]]):
        self.bounds = sizes_to_offsets([len(page) for page in pages])
        parents, tags, cues, texts, in_link, _ = zip(
            *chain.from_iterable(pages), strict=True
        )
        self._nodes = np.arange(len(tags))
        self._roots = np.repeat(self.bounds[:-1], np.diff(self.bounds))
        self._parents = self._roots + np.maximum(parents, 0)
        self._groups = np.array(
            [_GROUP_BY_TAG.get(tag, len(_TAG_GROUPS)) for tag in tags]
        )
        self._cues = np.array(cues)
        self._in_link = np.array(in_link)
        self._chars = np.array([len(text.strip()) for text in texts])
        self._stops = np.array([text.count(".") + text.count(",") for text in texts])
        self._is_stock = np.array(list(map(_is_boilerplate_text, texts)))

        ends = (self._nodes + 1).tolist()
        parent_ids = self._parents.tolist()
        for node in reversed(range(len(ends))):
            if ends[node] > ends[parent_ids[node]]:
                ends[parent_ids[node]] = ends[node]
        self._ends = np.array(ends)
        self.has_text = self._below(self._chars) > 0

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per node where `has_text` is true."""
        feature_groups = (
            self._density(),
            self._attributes(),
            self._position(),
            self._siblings(),
        )
        columns = [column[self.has_text] for column in chain(*feature_groups)]
        return np.stack(columns, axis=1, dtype=np.float32)

    def holding(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are in `mask` or have a descendant in it."""
        return self._below(mask) > 0

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the most likely valid node selection, given each node's log odds of main text.

        A selected node requires its parent, and a selected element requires at least one child.
        Nodes without text have no log odds and inherit their parent's label.
        """
        nodes = np.flatnonzero(self.has_text).tolist()
        parent_ids = self._parents.tolist()
        scores = dict(zip(nodes, log_odds.tolist(), strict=True))
        best_child = {}
        for node in reversed(nodes):
            if node in best_child:
                scores[node] += min(scores[best_child[node]], 0)
            if (parent := parent_ids[node]) != node:
                scores[parent] += max(scores[node], 0)
                if scores[node] >= scores[best_child.setdefault(parent, node)]:
                    best_child[parent] = node
        selected = [True] * len(parent_ids)
        for node, parent in enumerate(parent_ids):
            is_candidate = scores.get(node, 1) > 0 or best_child.get(parent) == node
            selected[node] = selected[parent] and is_candidate
        return np.array(selected)

    def _density(self) -> Iterator[np.ndarray]:
        chars = self._below(self._chars)
        parents = self._parents
        text_node_counts = self._below(self._chars > 0)
        for column in (
            chars,
            _safe_ratio(chars, self._ends - self._nodes),
            _safe_ratio(chars, text_node_counts),
            _safe_ratio(self._below(self._chars * self._in_link), chars),
            _safe_ratio(self._below(self._stops), chars),
            _safe_ratio(self._below(self._is_stock), text_node_counts),
            _safe_ratio(chars, chars[self._roots]),
        ):
            yield from (column, column[parents], column[parents[parents]])

    def _attributes(self) -> Iterator[np.ndarray]:
        yield from (self._groups == group for group in range(len(_TAG_GROUPS)))
        yield from (
            self._groups[self._parents],
            self._groups[self._parents[self._parents]],
        )
        yield from (self._above(self._cues & cue.value > 0) for cue in Cue)
        is_boilerplate = self._cues & _BOILERPLATE_CUES > 0
        is_content = self._cues == Cue.CONTENT.value
        yield from (
            is_boilerplate,
            is_content,
            self._above(is_boilerplate),
            self._below(is_content),
        )
        n_content = self._below(is_content)
        is_outside_content = (
            (n_content[self._roots] > 0)
            & (n_content == 0)
            & (self._above(is_content) == 0)
        )
        is_header = self._cues & Cue.HEADER.value > 0
        yield from (
            self._beside_article(is_boilerplate),
            self._beside_article(is_header),
        )
        yield self._above(is_boilerplate & (n_content == 0)) * (
            n_content[self._roots] > 0
        )
        yield from (
            n_content[self._roots],
            is_outside_content,
            self._above(is_header & is_outside_content),
        )
        yield self._below(is_boilerplate)[self._roots]
        for tag in ("p", "li", "article"):
            yield self._above(self._groups == _GROUP_BY_TAG[tag])

    def _position(self) -> Iterator[np.ndarray]:
        """Yield depth and position relative to the last headline and the largest body text block."""
        depths = self._above(np.ones_like(self._nodes))
        char_offsets = sizes_to_offsets(self._chars)
        yield depths
        yield _safe_ratio(
            char_offsets[:-1] - char_offsets[self._roots],
            self._below(self._chars)[self._roots],
        )
        yield char_offsets[self._ends[self._roots]] - char_offsets[self._ends]

        is_outside_boilerplate = (
            self._beside_article(self._cues & _BOILERPLATE_CUES > 0) == 0
        )
        body_chars = self._chars * (is_outside_boilerplate & ~self._in_link)
        yield _safe_ratio(self._below(body_chars), self._below(body_chars)[self._roots])
        in_paragraph = self._groups[self._parents] == _GROUP_BY_TAG["p"]
        containers = np.where(in_paragraph, self._parents[self._parents], self._parents)
        is_headline = (self._groups == _GROUP_BY_TAG["h1"]) & is_outside_boilerplate
        for weights in (
            is_headline * self._nodes,
            np.bincount(containers, body_chars, len(body_chars)),
        ):
            is_landmark = self._heaviest(weights)
            has_landmark = self.holding(is_landmark)
            n_seen = sizes_to_offsets(is_landmark)
            lca_depth = self._above(has_landmark)
            yield from (
                has_landmark,
                depths - lca_depth,
                n_seen[1:] - n_seen[self._roots],
            )
            yield self._below(is_landmark * depths)[self._roots] - lca_depth
            yield self._above(~has_landmark & (self._groups >= _GROUP_BY_TAG["div"]))

    def _siblings(self) -> Iterator[np.ndarray]:
        chars = self._below(self._chars)
        parents = self._parents
        n_nodes = len(self._nodes)
        children = np.flatnonzero(self.has_text & (parents != self._nodes))
        children = children[np.argsort(parents[children], kind="stable")]
        n_children = np.bincount(parents[children], minlength=n_nodes)
        ranks, prev_chars, next_chars, n_same_group = np.zeros((4, n_nodes))
        ranks[children] = (
            np.arange(len(children)) - sizes_to_offsets(n_children)[parents[children]]
        )
        n_following = n_children[parents] - ranks - 1
        prev_chars[children] = np.roll(chars[children], 1) * (ranks[children] > 0)
        next_chars[children] = np.roll(chars[children], -1) * (
            n_following[children] > 0
        )
        group_keys = parents[children] * (len(_TAG_GROUPS) + 1) + self._groups[children]
        n_same_group[children] = np.bincount(group_keys)[group_keys]
        char_ratio = _safe_ratio(chars, chars[parents])
        for column in (
            n_children,
            ranks,
            n_following,
            prev_chars,
            next_chars,
            n_same_group,
            char_ratio,
        ):
            yield from (column, column[parents])

    def _beside_article(self, has_cue: np.ndarray) -> np.ndarray:
        """Count cue matches over each node and its ancestors, skipping any that contain an `h1`."""
        return self._above(has_cue & ~self.holding(self._groups == _GROUP_BY_TAG["h1"]))

    def _heaviest(self, weights: np.ndarray) -> np.ndarray:
        """Return a mask of the first node with the maximum positive weight in each page."""
        page_max = np.repeat(
            np.maximum.reduceat(weights, self.bounds[:-1]), np.diff(self.bounds)
        )
        is_max = (weights == page_max) & (weights > 0)
        return is_max & (np.cumsum(is_max) - sizes_to_offsets(is_max)[self._roots] == 1)

    def _below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node and its descendants."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self._ends] - prefix_sums[:-1]

    def _above(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self._ends, values, len(values) + 1)[:-1])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _is_boilerplate_text(text: str) -> bool:
    return (
        0 < len(text) <= _SHORT_TEXT
        and _BOILERPLATE_PATTERN.search(text.lower()) is not None
    )
