"""Feature extraction for classifying the text blocks of an HTML page.

Features cover word counts, link density and position relative to the page's *body* (the element
that directly holds the most text) and *title* (the last ``h1`` before the body ends). The *story*
is their lowest common ancestor. Blocks in the element enclosing the body are *near* it.
"""

from collections import Counter
from itertools import pairwise

import numpy as np

from tillwake.llm.arrays import lengths_to_offsets
from tillwake.llm.html_blocks import HEADING_TAGS, Block, Page

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading",
    "paragraph",
    "tagged_like_body",
    "content_mark",
    "in_story",
    "in_body",
    "is_title",
    "container_link_share",
    "near_body",
    "story_is_page",
)

# Blocks above this link density count as links.
_LINK_DENSITY_THRESHOLD = 0.15

# Cap the word count used for weighting so that one long notice is not mistaken for the body.
_PARAGRAPH_WORDS = 30

# An h1 with at most this many words is probably the site name.
_SITE_NAME_WORDS = 3


def flatten(html: str | None) -> tuple[list[str], np.ndarray]:
    """Return the block texts in document order and a row of ``FEATURES`` for each.

    Boilerplate and blocks before the title are excluded from the story. Boilerplate has a
    ``content_mark`` of -1.
    """
    page = Page(html or "")
    blocks = page.blocks
    if not blocks:
        return [], np.zeros((0, len(FEATURES)))
    candidates = {
        index: block
        for index, block in enumerate(blocks)
        if not page.is_furniture(block)
    }
    body = _find_body_range(list(candidates.values()), page.containers[-1])
    title_indices = [
        i
        for i, block in candidates.items()
        if block.scope.block_tag == "h1" and i < body.stop
    ]
    story_start = title_indices[-1] if title_indices else body.start
    story = next(
        container
        for container in page.containers
        if story_start in container and body[-1] in container
    )
    tag_counts = Counter(
        block.scope.block_tag
        for block in candidates.values()
        if block.container == body
    )
    dominant_tag = max(
        tag_counts,
        key=lambda tag: (tag not in HEADING_TAGS, tag_counts[tag]),
        default="p",
    )
    larger_containers = (
        container
        for container in page.containers
        if len(body) < len(container) < len(blocks)
    )
    body_parent = next(
        (container for container in larger_containers if body[0] in container), body
    )

    shallow_features = np.array(
        [(0, 0), *[(block.words, block.link_density) for block in blocks], (0, 0)]
    )
    is_link = [
        i in candidates and block.link_density > _LINK_DENSITY_THRESHOLD
        for i, block in enumerate(blocks)
    ]
    link_prefix_sums = lengths_to_offsets(is_link).tolist()
    context_features = [
        (
            block.scope.block_tag in HEADING_TAGS,
            block.scope.block_tag == "p",
            block.scope.block_tag == dominant_tag,
            block.scope.mark if index in candidates else -1,
            index in candidates and story_start <= index < story.stop,
            index in candidates and container == body,
            [index] == title_indices[-1:],
            (link_prefix_sums[container.stop] - link_prefix_sums[container.start])
            / len(container),
            index in candidates and index in body_parent,
            len(story) == len(blocks),
        )
        for index, block in enumerate(blocks)
        for container in [block.container]
    ]
    features = np.column_stack(
        [
            shallow_features[1:-1],
            shallow_features[:-2],
            shallow_features[2:],
            context_features,
        ]
    )
    return [block.text for block in blocks], features


def _find_body_range(blocks: list[Block], page_range: range) -> range:
    """Return the top-scoring container, boosting marked content and text at or after a headline."""
    titled_containers = {
        block.container for block in blocks if block.scope.block_tag == "h1"
    } - {page_range}
    for previous, block in pairwise(blocks):
        if previous.scope.block_tag == "h1" and previous.words > _SITE_NAME_WORDS:
            titled_containers.add(block.container)
    scores: Counter[range] = Counter()
    for block in blocks:
        boost = (1 + block.scope.mark) * (
            3 if block.container in titled_containers else 1
        )
        length_score = min(block.words, _PARAGRAPH_WORDS) ** 0.5
        scores[block.container] += boost * length_score * (1 - block.link_density)
    return max(scores, key=scores.get, default=page_range)
