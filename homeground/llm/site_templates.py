"""Extract the main text of web pages by removing boilerplate repeated across their site.

1. Parse each page and hash every subtree that contains text together with its layout position (its slot).
2. Count subtrees per host. Those that recur across many pages form the host's template.
3. Strip the template from each page. Boilerplate that a template cannot capture, such as reader comments
   or the menus of a single-page host, is detected from element names and link density.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from homeground.llm.batches import text_or_empty, with_computed_columns
from homeground.llm.html_blocks import HEADING_TAGS, Page, Run
from homeground.llm.tables import stored
from homeground.llm.urls import extract_url_host
from homeground.operators.joins import (
    MAX_BROADCAST_BYTES,
    left_join_adaptive,
    join_salted,
)
from homeground.session import checkpoint

LINK_DENSITY_THRESHOLD = 0.7

_NO_SLOT = 0
_PARAGRAPH_TAGS = HEADING_TAGS | {"p"}
_PROSE_TAGS = _PARAGRAPH_TAGS | {"li", "td", "th", "dd", "dt", "blockquote", "pre"}


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for including a subtree in its host's template. Pages with the same article count once.

    A subtree must appear on at least `min_pages` pages. It must also appear either on more than `fixed_share`
    of the host's pages, or on at least `rotating_share` of them in a slot dominated by such subtrees (e.g.
    rotating ads). The rotating rule excludes individual paragraphs and headings, so a sentence shared by
    some articles is preserved. These thresholds also cap template size at the average number of subtrees
    per page divided by `rotating_share`, regardless of the host's page count.
    """

    min_pages: int = 3
    fixed_share: float = 0.75
    rotating_share: float = 0.01


def detect_host_templates(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return `(host, template)` rows listing the template subtree hashes of each host that has any."""

    def hash_subtrees(html: pa.Array) -> tuple:
        article_hashes, slots, digests = [], [], []
        for page in map(Page, html.to_pylist()):
            text_blocks = (block for block in page.blocks if block.digest)
            slot_by_digest = {
                block.digest: _NO_SLOT if block.tag in _PARAGRAPH_TAGS else block.slot
                for block in text_blocks
            }
            article_hashes.append(xxh3_64_intdigest(main_text(page).encode()) >> 1)
            slots.append(list(slot_by_digest.values()))
            digests.append(list(slot_by_digest))
        return article_hashes, slots, digests

    pages = pages.select(extract_url_host("url").alias("host"), "html").filter(
        "host != ''"
    )
    schema = "article bigint, slot array<bigint>, digest array<bigint>"
    hashed_pages = with_computed_columns(
        pages, ["html"], hash_subtrees, schema, drop=["html"]
    )
    unique_pages = hashed_pages.groupBy("host", "article").agg(
        F.max(F.arrays_zip("slot", "digest")).alias("subtrees")
    )
    unique_pages = stored(unique_pages.drop("article"), "subtrees")

    subtrees = unique_pages.select("host", F.inline("subtrees"))
    subtree_counts = subtrees.groupBy("host", "slot", "digest").agg(
        F.count("*").alias("pages")
    )
    page_counts = unique_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    subtree_counts = join_salted(
        subtree_counts.filter(F.col("pages") >= rule.min_pages),
        page_counts,
        ["host"],
        F.col("digest"),
    )
    subtree_counts = checkpoint(
        subtree_counts.filter(
            F.col("pages") >= rule.rotating_share * F.col("host_pages")
        )
    )

    is_fixed = F.col("pages") > rule.fixed_share * F.col("host_pages")
    slot_stats = subtree_counts.groupBy("host", "slot").agg(
        F.sum("pages").alias("recurring"),
        F.collect_list("digest").alias("all"),
        F.collect_list(F.when(is_fixed, F.col("digest"))).alias("fixed"),
    )
    slot_stats = slot_stats.join(
        subtrees.groupBy("host", "slot").agg(F.count("*").alias("filled")),
        ["host", "slot"],
    )
    is_rotating = f"slot != {_NO_SLOT} AND 2 * recurring > filled"
    template_digests = slot_stats.selectExpr(
        "host", f"explode(if({is_rotating}, all, fixed)) AS digest"
    )
    return template_digests.groupBy("host").agg(
        F.collect_list("digest").alias("template")
    )


def extract_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Replace `html` with `text`: the page's main content blocks in document order, joined by single spaces.

    Requires a `url` column. Character references are decoded and whitespace is collapsed. Null or empty HTML
    yields empty text. Pages without a host have no template. Duplicate rows and all other columns are preserved.
    """

    def strip_templates(html: pa.Array, templates: pa.Array) -> tuple:
        digests = (
            set(template.values.to_numpy().tolist()) if template.is_valid else ()
            for template in templates
        )
        return (list(map(main_text, map(Page, html.to_pylist()), digests)),)

    passthrough_cols = F.struct("*").dropFields("html", "text").alias("row")
    df = pages.select(
        extract_url_host("url").alias("host"),
        text_or_empty("html").alias("html"),
        passthrough_cols,
    )
    df = left_join_adaptive(
        df,
        detect_host_templates(pages, rule),
        ["host"],
        F.to_json("row"),
        max_broadcast_bytes,
    )
    input_cols = ["html", "template"]
    return with_computed_columns(
        df, input_cols, strip_templates, "text string", input_cols
    ).select("row.*", "text")


def main_text(page: Page, template: Container[int] = ()) -> str:
    """Return the page's article text, excluding subtrees whose digests are in `template`."""
    is_removed = _flag_removed_blocks(page, template)
    runs = [run for run in page.runs if not is_removed[run.block]]
    prose_chars = _subtree_sums(
        page, ((run.block, len(run.text) - run.link_chars) for run in runs)
    )
    root = _find_article_by_markup(page, prose_chars) or _infer_article_block(
        page, runs
    )
    in_article = [index == root for index in range(len(page.blocks))]
    for index in range(root + 1, len(in_article)):
        in_article[index] = in_article[page.blocks[index].parent]
    return " ".join(run.text for run in runs if in_article[run.block])


def _subtree_sums(page: Page, block_values: Iterable[tuple[int, int]]) -> list[int]:
    sums = [0] * len(page.blocks)
    for block_index, value in block_values:
        sums[block_index] += value
    for index in range(len(sums) - 1, 0, -1):
        sums[page.blocks[index].parent] += sums[index]
    return sums


def _flag_removed_blocks(page: Page, template: Container[int]) -> list[bool]:
    """Flag template, hidden, boilerplate and link-list blocks, along with their descendants."""
    blocks = page.blocks
    link_chars = _subtree_sums(page, ((run.block, run.link_chars) for run in page.runs))
    prose_chars = _subtree_sums(
        page, ((run.block, len(run.text) - run.link_chars) for run in page.runs)
    )
    h1_counts = _subtree_sums(
        page, ((index, block.tag == "h1") for index, block in enumerate(blocks))
    )
    main_counts = _subtree_sums(
        page, ((index, block.tag == "main") for index, block in enumerate(blocks))
    )

    is_removed = [False] * len(blocks)
    in_article = [False] * len(blocks)
    for index, block in enumerate(blocks[1:], 1):
        marks, in_article[index] = (
            block.marks,
            block.marks.main or in_article[block.parent],
        )
        is_site_header = marks.header and not in_article[index]
        is_link_list = block.tag not in _PROSE_TAGS and link_chars[
            index
        ] > LINK_DENSITY_THRESHOLD * (link_chars[index] + prose_chars[index])
        wraps_article = main_counts[index] or (
            h1_counts[index] and 2 * prose_chars[index] > prose_chars[0]
        )
        is_boilerplate = (
            marks.furniture or is_site_header or (is_link_list and not h1_counts[index])
        )
        is_removed[index] = (
            is_removed[block.parent]
            or block.digest in template
            or marks.hidden
            or (is_boilerplate and not wraps_article)
        )
    return is_removed


def _find_article_by_markup(page: Page, prose_chars: list[int]) -> int:
    """Return the index of the longest block marked as main content, preferring an `<article>` with an `<h1>`, or 0."""
    candidates = [
        index
        for index, block in enumerate(page.blocks)
        if block.marks.main and prose_chars[index]
    ]
    h1_counts = _subtree_sums(
        page, ((index, block.tag == "h1") for index, block in enumerate(page.blocks))
    )
    articles = [
        index
        for index in candidates
        if page.blocks[index].tag == "article" and h1_counts[index]
    ]
    return max(articles or candidates, key=prose_chars.__getitem__, default=0)


def _infer_article_block(page: Page, runs: list[Run]) -> int:
    """Return the index of the smallest container enclosing the headline and all paragraphs in the main slot.

    The main slot is the one with the most non-link text under a single parent. Comments and teasers may
    have more text in total, but each has its own wrapper element.
    """
    blocks, sibling_chars = page.blocks, Counter()
    for run in runs:
        sibling_chars[blocks[run.block].slot, blocks[run.block].parent] += (
            len(run.text) - run.link_chars
        )
    main_slot, _ = max(sibling_chars, key=sibling_chars.get, default=(None, 0))
    content_indices = [
        run.block
        for run in runs
        if blocks[run.block].slot == main_slot or blocks[run.block].tag == "h1"
    ]
    content_counts = _subtree_sums(
        page,
        (
            (blocks[i].parent if blocks[i].tag in _PARAGRAPH_TAGS else i, 1)
            for i in content_indices
        ),
    )
    root = (
        max(
            index
            for index, count in enumerate(content_counts)
            if count == content_counts[0]
        )
        if content_indices
        else 0
    )
    while root and blocks[root].tag not in ("div", "section", "form", "center", "td"):
        root = blocks[root].parent
    return root
