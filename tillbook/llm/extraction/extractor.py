"""Extract main text by scoring DOM nodes with boosted trees and decoding the scores into a consistent selection."""

from dataclasses import dataclass
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from tillbook.llm.extraction.dom import (
    ANNOTATION_ATTRIBUTE,
    BOILERPLATE_MASK,
    CUE_BITS,
    Node,
    parse,
)
from tillbook.llm.extraction.features import Forest, extract_node_features
from tillbook.llm.extraction.layouts import generate_training_pages
from tillbook.llm.sampling import bounded_sample
from tillbook.llm.tasks import map_text_column, sanitize_text


def decode(parents: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the most likely mask of main-text nodes given their log-odds, subject to the tree constraints.

    A node can be selected only if its parent is, and a selected non-leaf node must have a selected child. Parents
    must precede their children, and a root is its own parent. Dynamic programming finds the exact optimum in two
    passes.
    """
    parents = parents.tolist()
    gains = margins.tolist()
    best_child = [-1] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] >= 0:
            gains[node] += min(gains[best_child[node]], 0)
        if (parent := parents[node]) != node:
            gains[parent] += max(gains[node], 0)
            if best_child[parent] < 0 or gains[node] >= gains[best_child[parent]]:
                best_child[parent] = node
    selected: list[bool] = []
    for node, parent in enumerate(parents):
        selected.append(
            (parent == node or selected[parent])
            and (gains[node] > 0 or best_child[parent] == node)
        )
    return np.array(selected)


def join_blocks(leaves: list[Node]) -> str:
    """Concatenate the text of the leaves, one line per block, collapsing whitespace."""
    blocks = (
        "".join(leaf.text for leaf in block)
        for _, block in groupby(leaves, key=lambda leaf: leaf.block)
    )
    return "\n".join(" ".join(block.split()) for block in blocks)


@dataclass(frozen=True)
class Extractor:
    """Main-text extractor whose boosted trees predict the log-odds that a node's subtree contains main text."""

    trees: BoostedTrees

    def extract(self, pages: list[str]) -> list[str]:
        """Extract the main text from a non-empty list of in-memory pages. See `main_text` for the output format."""
        parsed = [parse(page) for page in pages]
        forest = Forest(parsed)
        selected = decode(
            forest.parent, self.trees.margins(extract_node_features(forest))
        ) & (forest.chars > 0)
        return [
            join_blocks(list(compress(*page)))
            for page in zip(parsed, np.split(selected, forest.roots[1:]))
        ]

    def main_text(self, html: Column | str = "html") -> Column:
        """Return a column with the article text of each full HTML page.

        Menus, headers, footers, sidebars, adverts, forms and comments are removed. Character references are decoded,
        whitespace within a block is collapsed, and blocks are joined with newlines; `<br>` ends a block. A null page
        or one without an article yields an empty string, never null. Malformed markup is parsed on a best-effort
        basis, with no limit on length or nesting depth.
        """
        return map_text_column(
            lambda pages: pa.array(self.extract(pages.to_pylist()), pa.string()),
            "string",
            html,
        )


def _build_training_examples(pages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return node features and labels for pages that are annotated or have exactly one non-boilerplate `<article>`."""
    forest = Forest([parse(page) for page in pages])
    is_annotated = np.array([node.annotation is not None for node in forest.nodes])
    in_boilerplate = (
        forest.above(forest.has_cue(BOILERPLATE_MASK - CUE_BITS["header"])) > 0
    )
    is_article = forest.is_a("article") & ~in_boilerplate
    has_annotations = forest.below(is_annotated)[forest.root] > 0
    has_one_article = forest.below(is_article)[forest.root] == 1
    in_article = (forest.above(is_article) > 0) & ~in_boilerplate
    is_main = np.where(
        has_annotations, [bool(node.annotation) for node in forest.nodes], in_article
    ) & (forest.chars > 0)
    return (
        extract_node_features(forest)[has_annotations | has_one_article],
        (forest.below(is_main) > 0)[has_annotations | has_one_article],
    )


def fit_extractor(
    pages: DataFrame,
    max_sample_pages: int = 200,
    max_page_bytes: int = 200_000,
    num_synthetic_pages: int = 1500,
    boosting_config: BoostingConfig = BoostingConfig(trees=80, depth=6, share=0.4),
) -> Extractor:
    """Train an extractor on a crawl with an `html` column. The crawl may be unlabelled or empty.

    Samples at most `max_sample_pages` pages of up to `max_page_bytes` each and deduplicates them. Labels are derived
    from a single `<article>` or from `data-main-text` attributes. The sample is augmented with `num_synthetic_pages`
    generated pages that cover other layouts.
    """
    is_candidate = F.col("html").rlike(f"(?i)<article|{ANNOTATION_ATTRIBUTE}") & (
        F.octet_length("html") <= max_page_bytes
    )
    candidates = pages.select(sanitize_text("html").alias("html")).filter(is_candidate)
    sample = [
        row.html
        for row in bounded_sample(candidates, max_sample_pages, "html").collect()
    ]
    examples = [
        *dict.fromkeys(sample),
        *generate_training_pages(num_synthetic_pages),
        "",
    ]
    features, labels = zip(
        *(
            _build_training_examples(examples[start : start + 20])
            for start in range(0, len(examples), 20)
        )
    )
    return Extractor(
        fit_trees(
            np.concatenate(features),
            np.concatenate(labels).astype(float),
            boosting_config,
        )
    )
