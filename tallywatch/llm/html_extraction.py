"""Extract the main text of web pages by removing each site's template boilerplate.

The first pass hashes the subtree of every block element and counts the pages per host that contain
it. The second pass removes the subtrees that recur on many of those pages. This needs no
site-specific rules. Semantic tags such as ``nav`` and ``article`` are also used, because
page-specific comments and rotating ads do not recur.
"""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import map_column
from tallywatch.llm.columns import null_to_empty, unpack_columns, pack_columns
from tallywatch.llm.html_tree import Element, TextBlock, hash_parts, parse_page
from tallywatch.llm.joins import join_variable_width_lookup, lookup_join
from tallywatch.llm.storage import store

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
# Sentinel subtree key for the whole page. Real subtree hashes are never negative.
_WHOLE_PAGE = -1
_MAX_LINK_SHARE = 0.5


@dataclass(frozen=True)
class TemplateParams:
    """Thresholds for classifying a subtree as part of a site's template.

    The subtree must appear on at least ``min_pages`` and ``min_share`` of the host's pages. Inside
    an article, ``article_share`` replaces ``min_share``, as articles legitimately share sentences.
    """

    min_pages: int = 5
    min_share: float = 0.3
    article_share: float = 0.8
    # Templates that take more memory than this are shuffled instead of broadcast.
    max_broadcast_bytes: int = 32 * 2**20


def extract_main_text(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    params: TemplateParams = TemplateParams(),
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, one per line in document order.

    Character references are decoded, and whitespace and ``br`` within a block collapse to a single
    space. Markup may be malformed and of any length or depth; null or empty HTML gives an empty
    text. A page whose URL is null or has no host has no template. Pages with the same main text
    count once, so duplicates never cause an article to be classified as template. Empty input gives
    an empty result. Other columns pass through, and an existing ``text`` column is replaced.
    """
    host = F.regexp_extract(F.lower(url_column), _HOST_PATTERN, 1)
    packed_df = pack_columns(
        pages,
        host=F.when(host != "", F.xxhash64(host)),
        html=null_to_empty(html_column).cast("binary"),
    )
    templates = _find_template_subtrees(packed_df.filter("host IS NOT NULL"), params)
    packed_df = join_variable_width_lookup(
        packed_df,
        templates,
        "host",
        64 + 8 * F.size("template"),
        params.max_broadcast_bytes,
    )
    return unpack_columns(
        packed_df,
        {
            "text": map_column(
                F.struct("html", "template"), _extract_main_texts, "string"
            )
        },
    )


def _find_template_subtrees(df: DataFrame, params: TemplateParams) -> DataFrame:
    """Return each host's recurring subtrees.

    Their number is bounded by the host's mean subtrees per page divided by the lower share
    threshold.
    """
    outline = map_column(
        F.col("html"), _extract_outlines, "struct<page: long, subtrees: array<long>>"
    )
    subtree_counts = store(
        df.select("host", outline.alias("outline"))
        .select("host", "outline.page", F.explode("outline.subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .agg(F.count_distinct("page").alias("pages"))
        .filter(F.col("pages") >= params.min_pages),
        "subtree-counts",
    )
    is_page = F.col("subtree") == _WHOLE_PAGE
    host_counts = subtree_counts.filter(is_page).select(
        "host", F.col("pages").alias("host_pages")
    )
    share_threshold = F.when(_is_in_article(), params.article_share).otherwise(
        params.min_share
    )
    return (
        lookup_join(subtree_counts.filter(~is_page), host_counts, "host")
        .filter(F.col("pages") >= share_threshold * F.col("host_pages"))
        .groupBy("host")
        .agg(F.collect_list("subtree").alias("template"))
    )


def _subtree_key(element: Element) -> int:
    """Return the subtree hash with its lowest bit replaced by the ``is_content`` flag."""
    return element.subtree & ~1 | element.is_content


def _is_in_article() -> Column:
    return F.col("subtree") % 2 == 1


def _extract_outlines(pages: pa.Array) -> pa.Array:
    outlines = []
    for html in pages.to_pylist():
        elements, blocks = parse_page(html.decode("utf-8-sig", "replace"))
        page_hash = hash_parts([block.text for block in _select_main_blocks(blocks)])
        outlines.append(
            (page_hash, [_WHOLE_PAGE, *{_subtree_key(element) for element in elements}])
        )
    return pa.array(
        outlines, pa.struct({"page": pa.int64(), "subtrees": pa.list_(pa.int64())})
    )


def _extract_main_texts(pages: pa.StructArray) -> pa.Array:
    texts = []
    for page in pages.to_pylist():
        elements, blocks = parse_page(page["html"].decode("utf-8-sig", "replace"))
        template_keys = set(page["template"] or ())
        boilerplate = _with_descendants(
            {element for element in elements if _subtree_key(element) in template_keys},
            elements,
        )
        content_blocks = [
            block
            for block in _select_main_blocks(blocks)
            if block.element not in boilerplate
        ]
        texts.append(
            "\n".join(
                block.text for block in _infer_article_blocks(elements, content_blocks)
            )
        )
    return pa.array(texts, pa.string())


def _select_main_blocks(blocks: list[TextBlock]) -> list[TextBlock]:
    """Return the blocks in ``article``, else those in ``main``, else all with low link density."""
    return (
        [block for block in blocks if block.element.in_article]
        or [block for block in blocks if block.element.in_main]
        or [block for block in blocks if block.link_share <= _MAX_LINK_SHARE]
    )


def _infer_article_blocks(
    elements: list[Element], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Keep the blocks in the smallest element that contains both the headline and the body.

    The body is the element whose direct child paragraphs hold the most text. All blocks are kept if
    there is no headline or the markup already identifies the article.
    """
    headline = next(
        (block.element for block in blocks if block.element.tag == "h1"), None
    )
    if headline is None or headline.is_content:
        return blocks
    text_lengths: Counter[Element] = Counter()
    for block in blocks:
        text_lengths[block.element.parent or block.element] += len(block.text)
    body_ancestors = set(text_lengths.most_common(1)[0][0].lineage())
    article_root = next(
        element for element in headline.parent.lineage() if element in body_ancestors
    )
    article_elements = _with_descendants({article_root}, elements)
    return [block for block in blocks if block.element in article_elements]


def _with_descendants(selected: set[Element], elements: list[Element]) -> set[Element]:
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected
