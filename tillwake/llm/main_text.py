"""Extract the main text of web pages by classifying text blocks as content or boilerplate.

The classifier is a decision tree. Its features are the word count and link density of each block
and its two neighbours (Kohlschütter et al., 2010), plus a few signals from the surrounding markup.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwake.llm.block_features import FEATURES, flatten
from tillwake.llm.decision_tree import Tree, classify, fit_tree
from tillwake.llm.words import iter_row_slices


def fit_block_tree(
    labelled_pages: DataFrame,
    max_pages: int = 1000,
    max_depth: int = 12,
    min_samples_leaf: int = 10,
) -> Tree:
    """Train a block classifier on pages with ``html`` and known main ``text`` (one block per line).

    At most ``max_pages`` pages are sampled by hash. Pages with null ``text`` are unlabelled and
    ignored. If there are no labelled blocks, the tree classifies every block as content.
    """
    pages = labelled_pages.select("html", "text").filter(F.col("text").isNotNull())
    feature_matrices = [np.zeros((0, len(FEATURES)))]
    labels = []
    for html, text in (
        pages.orderBy(F.xxhash64("html", "text")).limit(max_pages).collect()
    ):
        blocks, features = flatten(html)
        content_blocks = set(text.split("\n"))
        feature_matrices.append(features)
        labels += [block in content_blocks for block in blocks]
    return fit_tree(
        np.concatenate(feature_matrices),
        np.array(labels, bool),
        max_depth,
        min_samples_leaf,
    )


def main_text(html: Column | str, tree: Tree) -> Column:
    """Return all blocks that ``tree`` classifies as content, joined by newlines in page order.

    The result is an empty string if ``html`` is null or has no content blocks. Rows are processed
    independently, without a shuffle.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for row_slice in iter_row_slices(pages):
            blocks, features = zip(*map(flatten, pages[row_slice].to_pylist()))
            is_content = iter(classify(tree, np.concatenate(features)))
            texts += [
                "\n".join([block for block in page_blocks if next(is_content)])
                for page_blocks in blocks
            ]
        return pa.array(texts, pa.string())

    return extract(F.make_valid_utf8(html))
