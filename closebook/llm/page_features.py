"""Feature extraction for the content model: DOM structure and hashed per-node features."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np

from closebook.llm.arrays import lengths_to_offsets
from closebook.llm.dom import TEXT_TAG, Node
from closebook.llm.tree_crf import Forest

N_FEATURES = 1 << 14
# Edges are typed by their child node: container, prose element or text.
N_EDGE_KINDS = 3

PROSE_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())

# Common keywords in class, id and role attributes, grouped by category.
CUE_WORDS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar",
    "frame": "banner colophon contentinfo copyright foot footer header legal masthead topbar",
    "side": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "form": "login newsletter search share sharing signup social subscribe",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
}

_CUE_CATEGORY_BY_WORD = {
    word: category for category, words in CUE_WORDS.items() for word in words.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_ENDS = (".", "!", "?", "。", '"', "”")


def build_forest(pages: Sequence[list[Node]]) -> Forest:
    """Combine the pages into one forest, numbering nodes consecutively across pages."""
    nodes = list(chain.from_iterable(pages))
    sizes = np.array([len(page) for page in pages], np.int64)
    parents = np.array([node.parent for node in nodes], np.int64)
    node_features = list(chain.from_iterable(map(_extract_node_features, pages)))
    return Forest(
        np.where(
            parents < 0, -1, parents + np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        ),
        np.array([node.depth for node in nodes], np.int64),
        np.array(
            [2 if node.tag == TEXT_TAG else node.tag in PROSE_TAGS for node in nodes],
            np.int64,
        ),
        np.fromiter(chain.from_iterable(node_features), np.int64),
        lengths_to_offsets(
            np.array([len(features) for features in node_features], np.int64)
        ),
    )


def _extract_node_features(page: list[Node]) -> Iterator[tuple[int, ...]]:
    """Yield the hashed feature indices for each node."""
    chars = [len(node.text) for node in page]
    link_chars = [node.link_chars for node in page]
    # Non-link characters under each node, excluding those in nested containers.
    prose_chars = [total - linked for total, linked in zip(chars, link_chars)]
    has_title = [node.tag == "h1" for node in page]
    has_article = [False] * len(page)
    subtree_ends = list(range(len(page)))
    for idx in range(len(page) - 1, 0, -1):
        tag, parent = page[idx].tag, page[idx].parent
        subtree_ends[parent] = max(subtree_ends[parent], subtree_ends[idx])
        chars[parent] += chars[idx]
        link_chars[parent] += link_chars[idx]
        has_title[parent] |= has_title[idx] and link_chars[idx] < chars[idx]
        has_article[parent] |= has_article[idx] or tag in ("article", "main")
        if tag == TEXT_TAG or tag in PROSE_TAGS:
            prose_chars[parent] += prose_chars[idx]

    max_prose_idx = prose_chars.index(max(prose_chars))
    # Treat the last title as the article title; earlier ones are assumed to be the site title.
    title_idx = max((idx for idx, flag in enumerate(has_title) if flag), default=None)
    container_counts = Counter(
        (node.parent, node.tag, node.names) for node in page if _is_container(node)
    )
    list_parents = {
        parent for (parent, _, _), count in container_counts.items() if count > 1
    }

    def get_relation(idx: int, reference_idx: int | None) -> str:
        if reference_idx is None:
            return "none"
        if idx <= reference_idx:
            return "around" if reference_idx <= subtree_ends[idx] else "before"
        if idx <= subtree_ends[reference_idx]:
            return "inside"
        return "beside" if page[idx].parent == page[reference_idx].parent else "after"

    for idx, node in enumerate(page):
        length = min(chars[idx].bit_length(), 11)
        link_density = -(-4 * link_chars[idx] // max(chars[idx], 1))
        if node.tag == TEXT_TAG:
            ends_sentence = node.text.endswith(_SENTENCE_ENDS)
            yield _text_features(
                page[node.parent].tag,
                length,
                link_density,
                ends_sentence,
                "©" in node.text,
            )
        elif node.tag in PROSE_TAGS:
            yield _prose_features(node.tag, link_density) + _name_features(
                node.names, "prose"
            )
        else:
            text_share = (
                5 * (chars[idx] - link_chars[idx]) // (chars[0] - link_chars[0] + 1)
            )
            relations = (
                get_relation(idx, title_idx),
                get_relation(idx, max_prose_idx),
                idx == max_prose_idx,
            )
            structure = (
                has_article[idx],
                idx in list_parents,
                container_counts[node.parent, node.tag, node.names] > 1,
            )
            features = _container_features(
                node.tag, length, link_density, text_share, relations, structure
            )
            yield features + _name_features(node.names, "around" in relations)


def _is_container(node: Node) -> bool:
    return node.tag != TEXT_TAG and node.tag not in PROSE_TAGS


def _hash_features(*features: object) -> tuple[int, ...]:
    return tuple(crc32(repr(feature).encode()) % N_FEATURES for feature in features)


@lru_cache(maxsize=4096)
def _text_features(
    parent: str, length: int, links: int, ending: bool, mark: bool
) -> tuple[int, ...]:
    return _hash_features(
        ("text in", parent),
        ("text", length, ending),
        ("text links", links),
        ("©", mark),
    )


@lru_cache(maxsize=4096)
def _prose_features(tag: str, links: int) -> tuple[int, ...]:
    return _hash_features(("prose", tag), ("prose links", links))


@lru_cache(maxsize=4096)
def _container_features(
    tag: str, length: int, links: int, share: int, sides: tuple, build: tuple
) -> tuple[int, ...]:
    size_features = ("length", length), ("links", links), ("share", share)
    layout_features = enumerate(sides + build)
    return _hash_features(
        tag, (tag, sides[0]), *size_features, sides, (sides[0], build), *layout_features
    )


@lru_cache(maxsize=4096)
def _name_features(names: str, setting: str | bool) -> tuple[int, ...]:
    words = sorted({word.lower() for word in _NAME_WORD.findall(names)})
    categories = sorted(
        {_CUE_CATEGORY_BY_WORD[word] for word in words if word in _CUE_CATEGORY_BY_WORD}
    )
    summary = (
        setting,
        bool(names),
        "content" in categories,
        bool(set(categories) - {"content"}),
    )
    unknown_words = (
        ("name", word) for word in words if word not in _CUE_CATEGORY_BY_WORD
    )
    return _hash_features(
        summary, *(("cue", category) for category in categories), *unknown_words
    )
