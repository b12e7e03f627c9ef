"""Train the tree model on labelled pages and use it to extract main text."""

from collections.abc import Sequence
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from gridtide.llm.frames import Columns, map_slices
from gridtide.llm.html.dom import parse
from gridtide.llm.html.features import Nodes
from gridtide.llm.html.layouts import generate_labelled_layouts
from gridtide.llm.html.tree_model import ARTICLE, CLUTTER, WRAPPER, TreeModel

BLOCK_BREAK = "\n\n"
TRAINING_PAGES = 600


def extract_main_text(
    pages: DataFrame, model: TreeModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from each row's full `html`, without a shuffle.

    A block is classified as main text if its predicted probability exceeds `threshold`. Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined with a blank line. `model` defaults to
    `starter_model()`.

    Null pages, empty pages and pages without an article yield an empty string. Malformed HTML is parsed on a
    best-effort basis, with no length or depth limit. Rows are processed independently, so null and duplicate IDs or
    URLs pass through. Empty input yields an empty DataFrame.
    """
    html_df = pages.selectExpr(
        "CAST(page_id AS long) AS page_id", "url", "make_valid_utf8(html) AS html"
    )
    extract_fn = partial(_extract_slice, model or starter_model(), threshold)
    return map_slices(
        html_df, extract_fn, "page_id long, url string, text string", column="html"
    )


def train_extractor(
    labelled_df: DataFrame, max_pages: int = TRAINING_PAGES
) -> TreeModel:
    """Fit a model on the `html` and `main_text` columns. Blocks in `main_text` must be separated by blank lines.

    Drops rows with a null in either column, then samples at most `max_pages` rows by content hash.
    """
    sample = (
        labelled_df.select("html", "main_text")
        .dropna()
        .orderBy(xxhash64("html", "main_text"))
        .limit(max_pages)
    )
    return fit_examples([tuple(row) for row in sample.collect()])


@cache
def starter_model() -> TreeModel:
    """Return a model trained on synthetic pages with common layouts, for use when no labelled data is available."""
    return fit_examples(generate_labelled_layouts(TRAINING_PAGES))


def fit_examples(examples: Sequence[tuple[str, str]]) -> TreeModel:
    """Fit a model on `(html, main_text)` pairs.

    The innermost element containing all the main text is labelled `ARTICLE`, as are its descendants that contain
    any main text.
    """
    if not examples:
        raise ValueError("There are no labelled pages to train on")
    nodes = Nodes([parse(html) for html, _ in examples])
    main_blocks = [
        {" ".join(block.split()) for block in text.split(BLOCK_BREAK)}
        for _, text in examples
    ]
    is_main = nodes.is_text & [
        text in main_blocks[page_idx]
        for page_idx, text in zip(nodes.pages, nodes.texts)
    ]
    n_main = nodes.forest.subtree_sums(is_main)
    contains_all_main = (n_main == n_main[nodes.bounds[nodes.pages]]) & ~nodes.is_text
    is_wrapper = nodes.forest.subtree_sums(contains_all_main) > 1
    return TreeModel.fit(
        nodes.forest,
        nodes.features(),
        np.select([n_main == 0, is_wrapper], [CLUTTER, WRAPPER], ARTICLE),
    )


def main_texts(
    pages: Sequence[str | None], model: TreeModel, threshold: float = 0.5
) -> list[str]:
    nodes = Nodes([parse(html) for html in pages])
    beliefs, _ = model.marginals(nodes.forest, nodes.features())
    main_indices = np.flatnonzero(nodes.is_text & (beliefs[:, ARTICLE] > threshold))
    blocks = [nodes.texts[node_idx] for node_idx in main_indices]
    return [
        BLOCK_BREAK.join(blocks[start:end])
        for start, end in pairwise(np.searchsorted(main_indices, nodes.bounds))
    ]


def _extract_slice(model: TreeModel, threshold: float, rows: pa.RecordBatch) -> Columns:
    texts = main_texts(rows["html"].to_pylist(), model, threshold)
    return {"page_id": rows["page_id"], "url": rows["url"], "text": texts}
