"""Main text extraction from web pages, using a tree-structured CRF over the DOM.

Each node is labelled as a frame (a wrapper around the article), article content, or boilerplate.
Parent and child states are coupled, so predictions use context: a short heading is kept because of
its sibling paragraphs, and a long reader comment is dropped along with its enclosing section.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import as_list
from closebook.llm.corpus import sanitize_text
from closebook.llm.dom import TEXT_TAG, Node, parse_page
from closebook.llm.page_features import (
    N_EDGE_KINDS,
    N_FEATURES,
    PROSE_TAGS,
    build_forest,
)
from closebook.llm.page_layouts import generate_synthetic_pages
from closebook.llm.tree_crf import TreeCrf
from closebook.llm.workers import Columns, map_texts

FRAME, ARTICLE, BOILERPLATE = STATES = range(3)

_MAX_SAMPLED_PAGE_SIZE = 1 << 18


def train_extractor(labelled_pages: Iterable[tuple[str, str]]) -> TreeCrf:
    """Fit the model on (HTML, main text) pairs, with text blocks separated by blank lines."""
    pages, states = [], []
    for html, main_text in labelled_pages:
        pages.append(parse_page(html))
        main_blocks = {" ".join(block.split()) for block in main_text.split("\n\n")}
        states.extend(_states(pages[-1], main_blocks))
    shapes = N_FEATURES, N_EDGE_KINDS, len(STATES)
    return TreeCrf.fit(build_forest(pages), np.array(states, np.int64), shapes)


def bootstrap_extractor(
    pages: DataFrame, n_sampled: int = 200, n_synthetic: int = 500
) -> TreeCrf:
    """Fit the model without manually labelled data.

    Trains on `n_synthetic` generated pages plus a pseudo-labelled sample of up to `n_sampled` input
    pages. A sampled page is used only if it has a single `article` element containing plain prose.
    """
    ids = [
        row[0]
        for row in pages.select("page_id")
        .orderBy(F.xxhash64("page_id"))
        .take(n_sampled)
    ]
    is_sampled = F.col("page_id").isin(ids) & (
        F.octet_length("html") <= _MAX_SAMPLED_PAGE_SIZE
    )
    deduplicated = (
        pages.filter(is_sampled).groupBy("page_id").agg(F.min(sanitize_text("html")))
    )
    sample = sorted(html for _, html in deduplicated.collect())
    return train_extractor(
        chain(generate_synthetic_pages(n_synthetic), _pseudo_label_pages(sample))
    )


def extract_main_text(pages: DataFrame, model: TreeCrf) -> DataFrame:
    """Extract the main text from each page's full `html`, without a shuffle.

    Returns `page_id`, `url`, `text` and `confidence`. The text contains the blocks with an article
    probability above 0.5, in page order and joined by blank lines. The confidence is the mean
    probability of the keep-or-drop decisions over all blocks.

    Null pages, empty pages and pages without an article produce empty text. Malformed or truncated
    HTML is handled on a best-effort basis. Every input row produces one output row regardless of
    its id. Other columns are ignored, and empty input produces an empty result.
    """
    sanitized = pages.select("page_id", "url", sanitize_text("html").alias("html"))
    return map_texts(
        sanitized,
        partial(main_texts, model=model),
        "text string, confidence double",
        "html",
    )


def main_texts(html: pa.Array, model: TreeCrf) -> Columns:
    """Return the extracted `text` and `confidence` for each page in a batch."""
    pages = list(map(parse_page, as_list(html)))
    probs = iter(model.marginals(build_forest(pages))[0][:, ARTICLE].tolist())
    texts, confidences = [], []
    for page in pages:
        blocks = [
            (node.text, prob) for node, prob in zip(page, probs) if node.tag == TEXT_TAG
        ]
        texts.append("\n\n".join(text for text, prob in blocks if prob > 0.5))
        expected_errors = sum(min(prob, 1 - prob) for _, prob in blocks)
        confidences.append(1 - expected_errors / max(len(blocks), 1))
    return {"text": texts, "confidence": confidences}


def _states(page: list[Node], main_blocks: set[str]) -> list[int]:
    """Label each node, rooting the article at the innermost container of all the main blocks."""
    block_counts = [
        int(node.tag == TEXT_TAG and node.text in main_blocks) for node in page
    ]
    for idx in range(len(page) - 1, 0, -1):
        block_counts[page[idx].parent] += block_counts[idx]
    states = [ARTICLE if count else BOILERPLATE for count in block_counts]
    for node, count in zip(page[1:], block_counts[1:]):
        if (
            count == block_counts[0] > 0
            and node.tag != TEXT_TAG
            and node.tag not in PROSE_TAGS
        ):
            states[node.parent] = FRAME
    return states


def _pseudo_label_pages(sample: Iterable[str]) -> Iterator[tuple[str, str]]:
    for html in sample:
        page = parse_page(html)
        article_indices = {
            idx for idx, node in enumerate(page) if node.tag == "article"
        }
        if len(article_indices) != 1:
            continue
        descendants = []
        for idx, node in enumerate(page):
            if node.parent in article_indices:
                article_indices.add(idx)
                descendants.append(node)
        if descendants and all(map(_is_plain_prose, descendants)):
            yield html, "\n\n".join(node.text for node in descendants if node.text)


def _is_plain_prose(node: Node) -> bool:
    if node.tag == TEXT_TAG:
        return 2 * node.link_chars < len(node.text)
    return node.tag in PROSE_TAGS and not node.names
