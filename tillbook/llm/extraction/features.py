"""Numeric features for each DOM node, based on its subtree, attributes, position in the page and siblings."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from tillbook.llm.extraction.dom import BOILERPLATE_MASK, CUE_BITS, HEADINGS, TEXT, Node
from tillbook.llm.words import segment_offsets, segment_ids

_TAG_GROUPS = {
    "title": ["h1"],
    "heading": sorted(HEADINGS - {"h1"}),
    "paragraph": ["p"],
    "quotation": ["blockquote", "pre", "figure", "figcaption"],
    "list": ["ul", "ol", "dl", "li", "dt", "dd"],
    "table": ["table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"],
    "article": ["article"],
    "main": ["main"],
    "text": [TEXT],
}
_TAG_TO_GROUP = {
    tag: index for index, tags in enumerate(_TAG_GROUPS.values()) for tag in tags
}
_SENTENCE_ENDS = tuple('.!?…。"”')


def _numbers(node: Node) -> tuple[int, ...]:
    text = node.text.strip()
    group = _TAG_TO_GROUP.get(node.tag, -1)
    text_stats = (
        len(text),
        min(node.link_chars, len(text)),
        text.endswith(_SENTENCE_ENDS),
    )
    return (
        node.parent,
        node.end,
        node.depth,
        node.cues,
        group,
        node.controls,
        *text_stats,
    )


class Forest:
    """The DOM trees of several pages, concatenated into columnar arrays. A root is its own parent."""

    def __init__(self, pages: Sequence[list[Node]]) -> None:
        self.nodes = [node for page in pages for node in page]
        sizes = np.array([len(page) for page in pages])
        self.roots = segment_offsets(sizes)[:-1]
        self.page = segment_ids(sizes)
        self.root, self.number = self.roots[self.page], np.arange(len(self.nodes))
        parent, end, *columns = np.array([_numbers(node) for node in self.nodes]).T
        self.parent, self.end = parent + self.root, end + self.root
        (
            self.depth,
            self.cues,
            self._group,
            self.controls,
            self.chars,
            self.link_chars,
            self.sentences,
        ) = columns

    def is_a(self, group: str) -> np.ndarray:
        """Return a mask of the nodes whose tag is in the given `_TAG_GROUPS` group."""
        return self._group == list(_TAG_GROUPS).index(group)

    def has_cue(self, cue_bits: int) -> np.ndarray:
        """Return a mask of the nodes that have any of `cue_bits` set."""
        return (self.cues & cue_bits) != 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        prefix_sums = segment_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors that are in `mask`, including the node itself."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self in `mask`, falling back to its root."""
        ancestors = np.where(mask, self.number, self.parent)
        while (ancestors[ancestors] != ancestors).any():
            ancestors = ancestors[ancestors]
        return ancestors

    def over_children(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's direct children."""
        return np.bincount(
            self.parent, values * (self.parent != self.number), len(self.nodes)
        )

    def best_in_page(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the argmax of `values` within its page. Ties go to the first node."""
        is_max = values == np.maximum.reduceat(values, self.roots)[self.page]
        return np.minimum.reduceat(
            np.where(is_max, self.number, len(values)), self.roots
        )[self.page]

    def holds(self, subtree_roots: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Check element-wise whether the subtree rooted at `subtree_roots[i]` contains `nodes[i]`."""
        return (subtree_roots <= nodes) & (nodes < self.end[subtree_roots])


class _FeatureExtractor:
    """Computes the subtree, attribute, position and sibling features of a forest."""

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        self.is_leaf = forest.chars > 0
        self.is_title = forest.is_a("title")
        self.chars, self.leaves = forest.below(forest.chars), forest.below(self.is_leaf)
        self.prose = forest.below(forest.chars - forest.link_chars)
        self.link_density = 1 - (self.prose + 1) / (self.chars + 1)
        self.page_share = self.prose / (self.prose[forest.root] + 1)
        self.is_boilerplate = forest.has_cue(BOILERPLATE_MASK)
        self.is_content = forest.has_cue(CUE_BITS["content"]) & ~self.is_boilerplate

    @cached_property
    def in_clutter(self) -> np.ndarray:
        """Mask of the nodes inside a likely boilerplate element.

        Headers do not count, nor do wrappers that contain a title or `<main>` and most of the page's non-link text.
        """
        forest = self.forest
        is_wrapper = (forest.below(self.is_title | forest.is_a("main")) > 0) & (
            self.page_share > 0.5
        )
        return (
            forest.above(
                forest.has_cue(BOILERPLATE_MASK - CUE_BITS["header"]) & ~is_wrapper
            )
            > 0
        )

    @cached_property
    def body(self) -> np.ndarray:
        """For each node, the index of its page's likely article body.

        This is the element with the most non-link text in its leaf children, weighted up for content cues and titles
        and down for boilerplate.
        """
        forest = self.forest
        weights = np.where(self.in_clutter, 0.001, 1) * np.where(
            forest.above(self.is_content) > 0, 3, 1
        )
        title_boost = np.where(forest.over_children(self.is_title) > 0, 3, 1)
        return forest.best_in_page(
            forest.over_children(self.prose * self.is_leaf * weights) * title_boost
        )

    def subtree(self) -> Iterator[np.ndarray]:
        forest = self.forest
        yield from (
            self.is_leaf,
            self.chars,
            self.leaves,
            self.link_density,
            self.page_share,
            forest.controls,
        )
        yield self.chars / (forest.end - forest.number)
        yield forest.below(forest.sentences) / np.maximum(self.leaves, 1)
        yield forest.below(self.is_leaf & ~self.in_clutter) / np.maximum(self.leaves, 1)
        yield from (
            forest.below(mask)
            for mask in (self.is_title, forest.is_a("paragraph"), self.is_content)
        )

    def attributes(self) -> Iterator[np.ndarray]:
        forest = self.forest
        yield from (forest.is_a(group) for group in _TAG_GROUPS)
        yield from (
            self.is_boilerplate,
            self.is_content,
            self.in_clutter,
            forest.above(self.is_boilerplate),
        )
        yield from (
            forest.above(forest.has_cue(CUE_BITS[name]))
            for name in ("header", "comment", "form")
        )
        nearest_boilerplate = forest.nearest(self.is_boilerplate)
        nearest_content = forest.nearest(self.is_content)
        yield np.sign(nearest_content - nearest_boilerplate)
        yield np.where(
            self.is_boilerplate[nearest_boilerplate],
            self.page_share[nearest_boilerplate],
            1,
        )
        yield forest.holds(nearest_boilerplate, self.body)
        for is_landmark in (
            forest.is_a("article") & ~self.in_clutter,
            self.is_content & ~self.in_clutter,
        ):
            on_path = (forest.above(is_landmark) > 0) | (forest.below(is_landmark) > 0)
            yield np.where(forest.below(is_landmark)[forest.root] > 0, 2.0 * on_path, 1)

    def position(self) -> Iterator[np.ndarray]:
        forest, body = self.forest, self.body
        contains_body = forest.holds(forest.number, body)
        in_body = forest.holds(body, forest.number)
        common_ancestor = forest.nearest(contains_body)
        yield from (
            forest.depth,
            contains_body,
            in_body,
            contains_body | in_body,
            forest.number < body,
        )
        yield from (
            forest.depth[body] - forest.depth[common_ancestor],
            forest.depth - forest.depth[common_ancestor],
        )
        yield from (
            self.is_content[common_ancestor],
            forest.above(forest.is_a("article"))[common_ancestor],
            forest.depth[body],
        )
        title_counts = forest.below(self.is_title)
        cumulative_titles = np.cumsum(self.is_title)
        yield title_counts[body]
        yield (title_counts[forest.root] > 0) & (
            cumulative_titles[forest.end - 1] == cumulative_titles[forest.root]
        )
        yield (forest.number - forest.root) / (forest.end[forest.root] - forest.root)

    def siblings(self) -> Iterator[np.ndarray]:
        forest, parent = self.forest, self.forest.parent
        count = np.maximum(forest.over_children(np.ones(len(parent)))[parent], 1)
        yield from (
            count,
            self.chars / (self.chars[parent] + 1),
            self.chars[parent] / count,
            forest.controls[parent],
        )
        yield from (
            self.link_density[parent],
            self.page_share[parent],
            self.link_density[parent[parent]],
        )
        yield forest.over_children(forest.is_a("paragraph"))[parent] / count
        next_sibling = np.where(
            forest.end < forest.end[parent], forest.end, forest.number
        )
        yield from (
            self.link_density[next_sibling],
            self.is_boilerplate[next_sibling],
            next_sibling == forest.number,
        )


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return the feature matrix, with one row per node."""
    extractor = _FeatureExtractor(forest)
    feature_groups = (
        extractor.subtree(),
        extractor.attributes(),
        extractor.position(),
        extractor.siblings(),
    )
    return np.array(
        [column for group in feature_groups for column in group], np.float32
    ).T
