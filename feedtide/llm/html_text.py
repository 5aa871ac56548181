"""Extract the main text of web pages using a graphical model over their element trees.

Every element and text node has one of three states: *frame* (a page layout container), *content* or
*boilerplate*. Parent-child potentials allow content inside a frame and boilerplate inside either, but
heavily penalize other states inside boilerplate. Context can therefore keep a two-word paragraph and
drop a long reader comment. A text node is kept if its probability of being content exceeds 0.5.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.arrays import sizes_to_offsets, chunk_texts
from feedtide.llm.columns import utf8_bytes
from feedtide.llm.dom import (
    ARTICLE,
    ARTICLE_HEADER,
    FURNITURE,
    HEADING_TAGS,
    MAIN,
    NAMED_FURNITURE,
    NAMED_MAIN,
    PLAIN,
    TEXT_NODE,
    BlockTree,
)
from feedtide.llm.sampling import hash_sample
from feedtide.llm.tree_model import Forest, TreeModel

FRAME, CONTENT, BOILERPLATE = range(3)
_CHUNK_BYTES = 1 << 20

# Prior weights of each feature for the frame, content and boilerplate states.
_PRIOR_WEIGHTS = {
    "page": (2, 0, -20),
    "in_furniture": (0, -10, 20),
    "in_landmark": (0, 20, 0),
    "in_named_main": (0, 3, 0),
    "around_landmark": (20, 0, 0),
    "beside_landmark": (0, -10, 10),
    "beside_named_main": (0, -2, 1),
    "text": (-8, 0, 0),
    "text_length": (0, 0.5, 0),
    "link_density": (0, -2, 2),
    "paragraph": (0, 1, 0),
    "heading": (0, 1, 0),
    "in_prose_holder": (0, 2, 0),
    "around_prose_holder": (2, 0, 0),
    "beside_prose_holder": (0, -1, 1),
}
# Prior pairwise scores, by parent state (rows) and child state (columns).
_PRIOR_PAIR_SCORES = ((0, 0, 0), (-6, 0, -2), (-6, -6, 0))
UNTRAINED_MODEL = TreeModel(
    np.array(list(_PRIOR_WEIGHTS.values()), float), np.array(_PRIOR_PAIR_SCORES, float)
)


def train_extractor(
    pages: DataFrame,
    label_col: str | None = None,
    max_pages: int = 300,
    max_page_bytes: int = 200_000,
) -> TreeModel:
    """Fit the model to a deterministic sample of at most ``max_pages`` distinct pages of up to ``max_page_bytes``.

    ``label_col`` names the column with each page's ground-truth main text. Without it, labels are derived
    from the markup of pages that use ``<article>`` or ``<main>``. Each page is also included with its
    markup hints masked, so the model learns to rely on text structure for pages that have none. Null and
    unlabelled pages are skipped; if no pages remain, the result is ``UNTRAINED_MODEL``.
    """
    html = F.col("html")
    is_labelled = (
        F.isnotnull(label_col) if label_col else html.rlike(r"(?i)<(article|main)[\s>]")
    )
    examples = pages.filter(is_labelled & (F.octet_length(html) <= max_page_bytes))
    examples = examples.select(
        *(utf8_bytes(name).alias(name) for name in ("html", label_col) if name)
    )
    sample = sorted(hash_sample(examples, max_pages).distinct().collect())
    if not sample:
        return UNTRAINED_MODEL

    augmented = _PageNodeArrays([row.html for row in sample] * 2)
    is_content = (
        augmented.found_in([row[label_col] for row in sample] * 2)
        if label_col
        else augmented.marked_as_content()
    )
    masked_kinds = np.where(augmented.page_of < len(sample), augmented.kinds, PLAIN)
    return UNTRAINED_MODEL.fitted(
        augmented.forest, augmented.features(masked_kinds), augmented.states(is_content)
    )


def main_text(model: TreeModel, html_col: str = "html") -> Column:
    """Extract each page's main text: its content blocks in order, whitespace-normalized and joined by spaces.

    Character references are decoded. Null, empty and boilerplate-only pages yield an empty string;
    text without markup is kept. Rows are processed independently, so there is no shuffle.
    """

    @F.arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        texts = (
            _PageNodeArrays(chunk.to_pylist()).main_texts(model)
            for chunk in chunk_texts(pages, _CHUNK_BYTES)
        )
        return pa.array(chain.from_iterable(texts), pa.string())

    return extract_main_text(utf8_bytes(html_col))


class _PageNodeArrays:
    """Columnar representation of the nodes of one or more pages."""

    def __init__(self, pages: Sequence[bytes]) -> None:
        trees = [BlockTree(page.decode("utf-8-sig", "replace")) for page in pages]
        self.bounds = sizes_to_offsets([len(tree.nodes) for tree in trees])
        self.page_of = np.arange(len(trees)).repeat(np.diff(self.bounds))
        self.roots = self.bounds[self.page_of]
        nodes = chain.from_iterable(tree.nodes for tree in trees)
        parents, depths, tags, kinds, self.texts, link_chars = zip(*nodes)
        self.forest = Forest(np.array(parents) + self.roots, np.array(depths))
        self.tags = np.array(tags, object)
        self.kinds = np.array(kinds)
        self.linked = np.array(link_chars)
        self.chars = np.fromiter(map(len, self.texts), int)

    def main_texts(self, model: TreeModel) -> list[str]:
        marginals = model.marginals(self.forest, self.features(self.kinds))
        is_content = ((marginals[:, CONTENT] > 0.5) & (self.chars > 0)).tolist()
        return [
            " ".join(compress(self.texts[start:end], is_content[start:end]))
            for start, end in pairwise(self.bounds)
        ]

    def features(self, kinds: np.ndarray) -> np.ndarray:
        """Build the feature matrix, with one row per node and one column per ``_PRIOR_WEIGHTS`` entry."""
        forest, tags = self.forest, self.tags
        in_boilerplate, is_landmark, best_kind = self._regions(kinds)
        in_landmark, contains_landmark, outside_landmark = self._relative_to(
            is_landmark
        )
        prose_chars = np.where(in_boilerplate, 0, self.chars - self.linked)
        in_prose, contains_prose, outside_prose = self._relative_to(
            self._prose_holders(prose_chars)
        )
        features_by_name = {
            "page": self.roots == np.arange(len(tags)),
            "in_furniture": in_boilerplate,
            "in_landmark": in_landmark & ~in_boilerplate & (best_kind > NAMED_MAIN),
            "in_named_main": in_landmark & ~in_boilerplate & (best_kind == NAMED_MAIN),
            "around_landmark": contains_landmark,
            "beside_landmark": outside_landmark & (best_kind > NAMED_MAIN),
            "beside_named_main": outside_landmark & (best_kind == NAMED_MAIN),
            "text": tags == TEXT_NODE,
            "text_length": np.log1p(self.chars / 40),
            "link_density": forest.gathered(self.linked)
            / np.maximum(forest.gathered(self.chars), 1),
            "paragraph": tags == "p",
            "heading": np.isin(tags, HEADING_TAGS),
            "in_prose_holder": in_prose,
            "around_prose_holder": contains_prose,
            "beside_prose_holder": outside_prose,
        }
        return np.column_stack([features_by_name[name] for name in _PRIOR_WEIGHTS])

    def marked_as_content(self) -> np.ndarray:
        """Return a mask of the nodes that the markup identifies as main content."""
        in_boilerplate, is_landmark, _ = self._regions(self.kinds)
        return self.forest.inherited(is_landmark) & ~in_boilerplate

    def found_in(self, main_texts: Sequence[bytes]) -> np.ndarray:
        """Return a mask of the text nodes that match each page's ground-truth main text, in document order."""
        is_matched = np.zeros(len(self.texts), bool)
        for expected, (start, end) in zip(main_texts, pairwise(self.bounds)):
            expected = " ".join(expected.decode(errors="replace").split()) + " "
            pos = 0
            for node in range(start, end):
                if self.texts[node] and expected.startswith(
                    self.texts[node] + " ", pos
                ):
                    is_matched[node], pos = True, pos + len(self.texts[node]) + 1
        return is_matched

    def states(self, is_content: np.ndarray) -> np.ndarray:
        """Propagate text node labels to elements. Ancestors of the innermost container of all content are frames."""
        forest = self.forest
        content_counts = forest.gathered(is_content & (self.chars > 0))
        has_all_content = (
            (content_counts == content_counts[self.roots])
            & (content_counts > 0)
            & (self.chars == 0)
        )
        states = np.where(content_counts > 0, CONTENT, BOILERPLATE)
        states[forest.parents[forest.children[has_all_content[forest.children]]]] = (
            FRAME
        )
        states[self.roots[content_counts[self.roots] == 0]] = FRAME
        return states

    def _regions(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per node, whether it is boilerplate, whether it has its page's top landmark kind, and that kind."""
        in_boilerplate = self._in_furniture(kinds)
        has_text = self.forest.gathered(np.where(in_boilerplate, 0, self.chars)) > 0
        # On a page with a <main>, articles outside it are teasers.
        is_main = (kinds == MAIN) & has_text
        outside_main = self._relative_to(is_main)[2] & self._page_maximum(is_main)
        landmark_kinds = np.where(
            (kinds <= ARTICLE) & has_text & ~outside_main, kinds, PLAIN
        )
        best_kind = self._page_maximum(landmark_kinds)
        return (
            in_boilerplate,
            (landmark_kinds == best_kind) & (landmark_kinds > PLAIN),
            best_kind,
        )

    def _in_furniture(self, kinds: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that the markup identifies as boilerplate."""
        forest = self.forest
        is_headline = self.tags == "h1"
        prose_chars = forest.gathered(self.chars - self.linked)
        in_headline = forest.inherited(is_headline)
        # A form or a class such as "sidebar-layout" may wrap the whole page, including the headline.
        wraps_page = (forest.gathered(is_headline | (kinds == MAIN)) > 0) & (
            2 * prose_chars > prose_chars[self.roots]
        )
        in_boilerplate = forest.inherited(
            (kinds == FURNITURE) | (kinds == NAMED_FURNITURE) & ~wraps_page
        )
        # In an article header, the headline counts as content but the byline does not.
        in_boilerplate = (
            in_boilerplate | forest.inherited(kinds == ARTICLE_HEADER) & ~in_headline
        )

        # If the page has an article with a headline and a body, untitled articles are teasers or comments.
        in_untitled = forest.inherited(
            (kinds == ARTICLE) & (forest.gathered(is_headline) == 0)
        )
        body_chars = forest.gathered(
            np.where(in_boilerplate | in_headline | in_untitled, 0, self.chars)
        )
        return in_boilerplate | in_untitled & self._page_maximum(
            (kinds == ARTICLE) & (body_chars > 0)
        )

    def _prose_holders(self, prose_chars: np.ndarray) -> np.ndarray:
        """Return a mask of the element in each page whose children contain the most non-link text."""
        parents = self.forest.parents
        child_chars = np.bincount(parents[parents], prose_chars, len(prose_chars))
        return child_chars == self._page_maximum(child_chars)

    def _page_maximum(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.bounds[:-1])[self.page_of]

    def _relative_to(
        self, is_selected: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return masks of the nodes that are in a selected subtree, are ancestors of one, or are neither."""
        in_subtree = self.forest.inherited(is_selected)
        is_ancestor = (self.forest.gathered(is_selected) > 0) & ~in_subtree
        return in_subtree, is_ancestor, ~in_subtree & ~is_ancestor
