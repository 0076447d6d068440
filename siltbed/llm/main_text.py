"""Extract the main content of a web page using tag path ratios.

Article blocks share a few tag paths with high text and punctuation density per container and per
block. These four features are combined into one score per path. Smoothing then propagates scores
to blocks that are close in page order and in the DOM tree, which boosts headings and lists. Paths
scoring above a fraction of the top score are classified as content. See Wu et al., "Web news
extraction via path ratios" (2013).
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from math import exp, prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.llm.cluster import distribute_package, to_utf8_bytes
from siltbed.llm.html_blocks import Block, Region, TagPath, extract_text_blocks

_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？،؟।]")
_GAUSSIAN_KERNEL = [exp(-(distance**2) / (2 * 6.0**2)) for distance in range(1, 7)]

# Score decay per element traversed: fixed for prose elements, by region for containers.
_PROSE_DECAY = 0.96
_CONTAINER_DECAY = {Region.PAGE: 0.35, Region.MAIN: 0.6, Region.ARTICLE: 0.85}
_OUTSIDE_REGION_WEIGHT = 0.15
# Some sites wrap the whole page in a form, or in a container named after the sidebar inside it.
_WRAPPERS = {"form", "sidebar"}


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    text_col: str = "text",
    threshold: float = 0.4,
) -> DataFrame:
    """Add each page's :func:`main_text` as ``text_col``, replacing any existing column of that name.

    No rows are dropped. Pages that are null, empty or have no main content yield an empty string.
    """
    distribute_package(pages.sparkSession)

    def extract(batch: pa.Array) -> pa.Array:
        texts = (
            main_text(page.as_py().decode(errors="replace"), threshold)
            for page in batch
        )
        return pa.array(texts, pa.string())

    return pages.withColumn(
        text_col, F.arrow_udf(extract, "string")(to_utf8_bytes(html_col))
    )


def main_text(html: str, threshold: float = 0.4) -> str:
    """Return blocks whose path scores above ``threshold`` times the top score, joined by blank lines."""
    blocks = [
        _tag_link_block(block)
        for block in _remove_boilerplate(extract_text_blocks(html))
    ]
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    best_region = max((path.region for path in blocks_by_path), default=Region.PAGE)
    weights = {
        path: _content_weight(group, best_region)
        for path, group in blocks_by_path.items()
    }
    scores = {
        path: _score_path(group) * weights[path]
        for path, group in blocks_by_path.items()
    }
    smoothed = _smooth_scores(blocks, scores)
    cutoff = threshold * max(scores.values(), default=0)
    content_paths = {
        path
        for path in blocks_by_path
        if max(scores[path], smoothed[path] * weights[path]) > cutoff
    }
    return "\n\n".join(block.text for block in blocks if block.path in content_paths)


def _remove_boilerplate(blocks: Sequence[Block]) -> list[Block]:
    """Drop boilerplate, exempting a form or sidebar around the title since it may be a page wrapper."""
    title_labels = (block.path.furniture for block in blocks if block.path.tag == "h1")
    wrapper_labels = min(filter(_WRAPPERS.issuperset, title_labels), default=())
    return [block for block in blocks if block.path.furniture in ((), wrapper_labels)]


def _tag_link_block(block: Block) -> Block:
    """Move a layout block that is mostly link text to a separate tag path."""
    is_link_block = block.path.is_layout and 2 * block.n_linked > len(block.text)
    return block._replace(path=block.path.child("a")) if is_link_block else block


def _score_path(blocks: Sequence[Block]) -> float:
    """Return the geometric mean of text length and punctuation count, per container and per block.

    An article fills a single container, whereas comments and teasers each have their own.
    """
    n_chars = sum(len(block.text) for block in blocks)
    n_punctuation = sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    n_containers = len({block.box for block in blocks})
    return (
        prod(n_chars / n * (1 + n_punctuation / n) for n in (n_containers, len(blocks)))
        ** 0.25
    )


def _content_weight(blocks: Sequence[Block], best_region: Region) -> float:
    """Return a weight that penalizes high link density and text outside the page's content region."""
    path = blocks[0].path
    if path.region and path.tag == "h1":
        return 1.0
    link_density = sum(block.n_linked for block in blocks) / sum(
        len(block.text) for block in blocks
    )
    return (1.0 if path.region == best_region else _OUTSIDE_REGION_WEIGHT) * (
        1 - link_density**2
    )


def _smooth_scores(
    blocks: Sequence[Block], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Return the highest score propagated to each path from a neighbouring block."""
    smoothed = dict.fromkeys(scores, 0.0)
    similarity = cache(_path_similarity)
    paths = [block.path for block in blocks]
    for distance, kernel_weight in enumerate(_GAUSSIAN_KERNEL, 1):
        for earlier, later in set(zip(paths, paths[distance:])):
            if earlier is not later:
                weight = kernel_weight * similarity(earlier, later)
                # Decay less for a title, which often precedes the container of the article body.
                backward_weight = weight**0.5 if earlier.tag == "h1" else weight
                smoothed[earlier] = max(
                    smoothed[earlier], backward_weight * scores[later]
                )
                smoothed[later] = max(smoothed[later], weight * scores[earlier])
    return smoothed


def _path_similarity(one: TagPath, other: TagPath) -> float:
    similarity = 1.0
    while one is not other:
        if one.depth < other.depth:
            one, other = other, one
        similarity *= (
            _CONTAINER_DECAY[one.parent.region] if one.is_layout else _PROSE_DECAY
        )
        one = one.parent
    return similarity
