"""Per-node model features: tags, attribute keywords, text length, link density and position in the page."""

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd

from gridtide.llm.html.dom import CONTROL, HEADINGS, ROOT, TEXT, Page
from gridtide.llm.html.tree_model import Forest
from gridtide.llm.texts import sizes_to_offsets

# Tags grouped by structural role. Unlisted tags default to the first group.
TAG_GROUPS = (
    "div section center",
    ROOT,
    TEXT,
    CONTROL,
    "p",
    "blockquote pre figure figcaption caption",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr",
    "td th",
    "article",
    "main",
    "header hgroup",
    "nav menu aside footer dialog address",
    "form fieldset",
)
TAG_GROUP_IDS = {
    tag: group_id for group_id, group in enumerate(TAG_GROUPS) for tag in group.split()
}

# Common keywords in class, id and role attributes, with one pattern per type of page component.
NAME_HINTS = [
    re.compile(pattern)
    for pattern in (
        r"article|content|\bmain|\bpost|entry|\bstory|\btext|prose|\bbody",
        r"\bnav|nav\b|menu|crumb|pagina|pager|toolbar|topbar|\btags\b|\btoc\b",
        r"header|masthead|\btop\b|\bhead\b|\bhdr\b|logo|brand",
        r"footer|\bfoot\b|\bftr\b|bottom|copyright|legal|contentinfo|colophon",
        r"\bside|aside|widget|\brail|complementary|related|recommend|popular|trending|teaser|\bmore\b",
        r"cookie|consent|gdpr|notice|\balert|modal|popup|overlay|disclaimer|paywall|dialog",
        r"\bads?\b|advert|adsby|adslot|adbox|sponsor|promo|banner",
        r"comment(?!ary)|\brepl[yi]|discuss|disqus|respon(d|ses?)\b|thread|feedback|\bcmts?\b",
        r"share|sharing|social|newsletter|subscri|sign ?up|login|search|byline|\bmeta\b|author",
        r"\b(has|with|no|without)\b|wrap|container|layout|\bpage\b",
    )
]
# Phrases typical of notices, adverts, forms and comments. Only matched in short blocks.
BOILERPLATE_PHRASES = re.compile(
    "©|copyright|rights reserved|cookies|privacy|advertisement|sponsored|subscribe|newsletter|sign in|sign up|log in"
    r"|share this|read more|related|comments?\b|\breply|posted by|says:|wrote:"
)
SHORT_BLOCK = 160
SENTENCE_ENDS = tuple('.!?"”。')
WORD_BREAKS = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")


class Nodes:
    """Columnar representation of the nodes in a batch of pages, concatenated in page order."""

    def __init__(self, pages: Sequence[Page]):
        self.titles = [page.title for page in pages]
        self.bounds = sizes_to_offsets([len(page.nodes) for page in pages])
        self.pages = np.repeat(np.arange(len(pages)), np.diff(self.bounds))
        parents, depths, tags, self.names, self.texts, link_chars = zip(
            *(node for page in pages for node in page.nodes)
        )
        parents = np.array(parents)
        self.forest = Forest(
            np.where(parents < 0, -1, parents + self.bounds[self.pages]),
            np.array(depths),
        )
        self.kinds = np.array([TAG_GROUP_IDS.get(tag, 0) for tag in tags])
        self.chars = np.array([len(text) for text in self.texts])
        self.linked = np.array(link_chars)
        self.is_text = self.chars > 0

    def features(self) -> np.ndarray:
        """Build a binary feature matrix with one row per node. Numeric features get one column per threshold."""
        subtree_sums = self.forest.subtree_sums
        is_text = self.is_text
        n_blocks = subtree_sums(is_text)
        n_chars = subtree_sums(self.chars)
        non_link_chars = subtree_sums(self.chars - self.linked)
        n_punctuated = subtree_sums(
            np.array([text.endswith(SENTENCE_ENDS) for text in self.texts])
        )
        n_boilerplate = subtree_sums(
            np.array([_has_boilerplate_phrase(text) for text in self.texts])
        )
        link_density = 1 - _safe_ratio(non_link_chars, n_chars)
        is_landmark = self._is("article", "main")
        has_landmark = subtree_sums(is_landmark) > 0
        block_offsets = np.cumsum(is_text) - is_text
        block_offsets -= self._of_page(block_offsets)
        numeric_features = [
            (n_chars * is_text, (10, 25, 60, 150, 400)),
            (link_density * is_text, (0.01, 0.5, 0.9)),
            (n_chars * ~is_text, (1, 25, 100, 400, 1500)),
            (link_density * ~is_text, (0.01, 0.2, 0.5, 0.9)),
            (n_blocks, (2, 3, 6, 15)),
            (_safe_ratio(n_chars, n_blocks) * (n_blocks > 1), (15, 40, 100, 250)),
            (
                _safe_ratio(non_link_chars, self._of_page(non_link_chars)),
                (0.05, 0.2, 0.5, 0.8, 0.999),
            ),
            (self._paragraph_rank(), (0.01, 0.2, 0.5, 0.999)),
            (_safe_ratio(n_punctuated, n_blocks), (0.01, 0.6, 0.999)),
            (_safe_ratio(n_boilerplate, n_blocks), (0.01, 0.3, 0.999)),
            (self._twins(n_blocks), (2, 3)),
        ]
        boolean_features = [
            subtree_sums(self._is(CONTROL)) > 0,
            block_offsets == 0,
            block_offsets + n_blocks == self._of_page(n_blocks),
            has_landmark,
            self._of_page(has_landmark)
            & ~has_landmark
            & ~self.forest.is_within(is_landmark),
            *self._headline_relations(block_offsets, n_blocks),
        ]
        columns = [
            self.kinds[:, None] == np.arange(len(TAG_GROUPS)),
            self._hints(),
            *(
                values[:, None] >= np.array(thresholds)
                for values, thresholds in numeric_features
            ),
            np.column_stack(boolean_features),
        ]
        return np.hstack(columns).astype(np.float32)

    def _is(self, *tags: str) -> np.ndarray:
        return np.isin(self.kinds, [TAG_GROUP_IDS[tag] for tag in tags])

    def _of_page(self, values: np.ndarray) -> np.ndarray:
        return values[self.bounds[self.pages]]

    def _page_maximum(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.bounds[:-1])[self.pages]

    def _hints(self) -> np.ndarray:
        codes, unique_names = pd.factorize(np.array(self.names, object))
        normalised_names = (WORD_BREAKS.sub(" ", name).lower() for name in unique_names)
        return np.array(
            [
                [bool(hint.search(words)) for hint in NAME_HINTS]
                for words in normalised_names
            ]
        )[codes]

    def _paragraph_rank(self) -> np.ndarray:
        """Return the non-link text length of each node's direct paragraphs, normalised by the page maximum."""
        parents = self.forest.parents
        leaves = np.flatnonzero(self.is_text)
        containers = parents[leaves]
        n_children = np.bincount(parents[parents >= 0], minlength=len(parents))
        containers = np.where(
            (n_children[containers] == 1) & (parents[containers] >= 0),
            parents[containers],
            containers,
        )
        paragraph_chars = np.bincount(
            containers, (self.chars - self.linked)[leaves], len(parents)
        )
        return _safe_ratio(paragraph_chars, self._page_maximum(paragraph_chars))

    def _twins(self, n_blocks: np.ndarray) -> np.ndarray:
        """Count similar siblings to detect repeated structures such as comments and teasers.

        Nodes with 2 to 5 text blocks are grouped by parent and tag group and get their group's size. Others get 0.
        """
        is_small = (n_blocks >= 2) & (n_blocks <= 5)
        group_keys = self.forest.parents * len(TAG_GROUPS) + self.kinds
        _, group_ids, group_sizes = np.unique(
            group_keys[is_small], return_inverse=True, return_counts=True
        )
        sibling_counts = np.zeros(len(n_blocks))
        sibling_counts[is_small] = group_sizes[group_ids]
        return sibling_counts

    def _headline_relations(
        self, block_offsets: np.ndarray, n_blocks: np.ndarray
    ) -> list[np.ndarray]:
        """Flag each node's position relative to the headline, the lead paragraph and their lowest common ancestor.

        The headline is the first heading contained in the page title, falling back to the first `h1` without links.
        The lead paragraph is the first prose block after the headline.
        """
        parents = self.forest.parents
        scores = (self.is_text & self._is("h1")[parents] & (self.linked == 0)).astype(
            int
        )
        for node_idx in np.flatnonzero(self.is_text & self._is(*HEADINGS)[parents]):
            title = self.titles[self.pages[node_idx]]
            scores[node_idx] += 2 * (
                self.texts[node_idx] in title and 2 * self.chars[node_idx] >= len(title)
            )

        def find_first_block(mask: np.ndarray) -> np.ndarray:
            return -self._page_maximum(np.where(mask, -block_offsets, -np.inf))

        def contains(block_idx: np.ndarray) -> np.ndarray:
            return (block_offsets <= block_idx) & (block_idx < block_offsets + n_blocks)

        headline = find_first_block(
            (scores > 0) & (scores == self._page_maximum(scores))
        )
        lead = find_first_block(
            (block_offsets > headline) & (self.chars - self.linked >= 60)
        )
        has_headline = np.isfinite(headline)
        is_common_ancestor = contains(headline) & contains(lead)
        is_lca = is_common_ancestor & (
            self.forest.subtree_sums(is_common_ancestor) == 1
        )
        outside_lca = (
            self._of_page(is_common_ancestor)
            & ~is_common_ancestor
            & ~self.forest.is_within(is_lca)
        )
        lca_has_body = self._page_maximum(n_blocks * is_lca) > 3
        before_headline = has_headline & (block_offsets + n_blocks <= headline)
        return [
            contains(headline),
            before_headline,
            contains(lead),
            ~has_headline,
            is_lca,
            outside_lca,
            outside_lca & lca_has_body,
        ]


def _has_boilerplate_phrase(text: str) -> bool:
    return 0 < len(text) <= SHORT_BLOCK and bool(
        BOILERPLATE_PHRASES.search(text.lower())
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
