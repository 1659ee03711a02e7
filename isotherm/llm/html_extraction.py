"""Extract the main text of web pages by removing each site's template.

A template is content that recurs on many pages of a host, regardless of how it is marked up. Elements marked up as
menus, adverts or other boilerplate are also removed, since rotating adverts and user comments do not recur.
"""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.columns import null_to_empty, url_host
from isotherm.llm.html_outline import Element, Outline
from isotherm.operators.joins import lookup_join
from isotherm.workspace import checkpoint_and_reset_stats, shared_table

# Tags, and keywords in a class, id or role attribute, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form head iframe menu nav noscript select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "replies share sidebar social sponsor sponsored subscribe".split()
)
_PROTECTED_TAGS = frozenset("body code h1 h2 h3 h4 h5 h6 html main".split())
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Heuristic for unlabelled menus: several links with only separators or a short caption between them.
_MENU_LINKS = 2
_MENU_LINK_SHARE = 0.6
_MENU_CAPTION_CHARS = 20


@dataclass(frozen=True)
class TemplateDetectionConfig:
    """Thresholds for classifying a subtree as part of a site template.

    A subtree must appear on at least ``min_pages`` and ``min_share`` of its host's distinct pages. Stricter thresholds
    apply inside an ``<article>``, because articles share quotations and stock sentences.
    """

    min_pages: int = 4
    min_share: float = 0.5
    min_pages_in_article: int = 10
    min_share_in_article: float = 0.8


def extract_main_text(
    pages: DataFrame,
    config: TemplateDetectionConfig = TemplateDetectionConfig(),
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each input row's ``key``, ``url``, main ``text``, ``n_chars`` and ``n_template_subtrees`` removed.

    The whole page is parsed. Character references are decoded, whitespace is collapsed, and blocks are joined with a
    single space. Null HTML produces empty text. A page without a host has no template, and identical pages of a host
    count once. Null and duplicate keys are passed through, other columns are ignored, and empty input produces empty
    output.
    """

    @F.arrow_udf("text string, n_template_subtrees bigint")
    def extract(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        digests = (
            {int(digest) for digest in (template.as_py() or "").split()}
            for template in templates
        )
        results = list(map(main_text, _parse_pages(htmls), digests))
        return pa.array(
            results, pa.struct({"text": pa.string(), "n_template_subtrees": pa.int64()})
        )

    df = pages.select(key, url, url_host(url), null_to_empty(html)).toDF(
        "key", "url", "host", "html"
    )
    with_templates = lookup_join(
        df, _detect_templates(df.filter("host <> ''"), config), ["host"], "left"
    )
    extracted = with_templates.select(
        "key", "url", extract("html", "template").alias("main")
    )
    n_chars = F.length("main.text").cast("bigint").alias("n_chars")
    return extracted.select(
        F.col("key").alias(key), "url", "main.text", n_chars, "main.n_template_subtrees"
    )


def _detect_templates(pages: DataFrame, config: TemplateDetectionConfig) -> DataFrame:
    """Return the ``template`` of each ``host`` as a space-separated list of subtree digests.

    The list's length is bounded by the average number of subtrees per page divided by the minimum share.
    """

    @F.arrow_udf("array<struct<digest: bigint, in_article: boolean>>")
    def hash_subtrees(htmls: pa.Array) -> pa.Array:
        subtrees = [
            list({(e.digest, e.in_article) for e in page.elements if e.is_block})
            for page in _parse_pages(htmls)
        ]
        return pa.array(
            subtrees,
            pa.list_(pa.struct({"digest": pa.int64(), "in_article": pa.bool_()})),
        )

    hashed = pages.select(
        "host",
        F.xxhash64("html").alias("page"),
        hash_subtrees("html").alias("subtrees"),
    )
    with shared_table(hashed.dropDuplicates(["host", "page"])) as distinct_pages:
        page_counts = distinct_pages.groupBy("host").agg(
            F.count("*").alias("host_pages")
        )
        subtree_counts = (
            distinct_pages.select("host", F.inline("subtrees"))
            .groupBy("host", "digest", "in_article")
            .count()
        )
        in_article = F.col("in_article")
        min_pages = F.when(in_article, config.min_pages_in_article).otherwise(
            config.min_pages
        )
        min_share = F.when(in_article, config.min_share_in_article).otherwise(
            config.min_share
        )
        candidates = lookup_join(
            subtree_counts.filter(F.col("count") >= min_pages), page_counts, ["host"]
        )
        template_subtrees = candidates.filter(
            F.col("count") / F.col("host_pages") >= min_share
        )
        digests = F.array_join(F.collect_list(F.col("digest").cast("string")), " ")
        return checkpoint_and_reset_stats(
            template_subtrees.groupBy("host").agg(digests.alias("template"))
        )


def _parse_pages(htmls: pa.Array) -> Iterator[Outline]:
    return (
        Outline(html.as_buffer().to_pybytes().decode(errors="replace"))
        for html in htmls
    )


def main_text(page: Outline, template: Collection[int]) -> tuple[str, int]:
    """Return the page text without boilerplate or template subtrees, and the number of template subtrees removed.

    ``template`` holds the digests of the subtrees to remove. If no text would remain, the page is treated as an
    article duplicated across its site, and only boilerplate is removed.
    """
    template_elements = [
        element for element in page.elements if element.digest in template
    ]
    boilerplate = [
        element for element in page.elements if _is_boilerplate(element, page)
    ]
    if text := _remaining_text(page, template_elements + boilerplate):
        return text, len(template_elements)
    return _remaining_text(page, boilerplate), 0


def _remaining_text(page: Outline, removed: list[Element]) -> str:
    fragments = [
        text if not is_removed else ""
        for text, is_removed in zip(page.fragments, _coverage(page, removed))
    ]
    for region in _find_content_candidates(page, fragments):
        if words := "".join(compress(fragments, _coverage(page, region))).split():
            return " ".join(words)
    return " ".join("".join(fragments).split())


def _find_content_candidates(
    page: Outline, fragments: list[str]
) -> Iterator[list[Element]]:
    """Yield candidate content regions in priority order.

    The order is ``<article>``, ``<main>``, then the innermost element containing the title and most of the other text.
    """

    def find_by_tag(tag: str) -> list[Element]:
        return [element for element in page.elements if element.name == tag]

    yield find_by_tag("article")
    yield find_by_tag("main")
    lengths = (
        0 if in_title else len(text.strip())
        for text, in_title in zip(fragments, _coverage(page, find_by_tag("h1")))
    )
    offsets = list(accumulate(lengths, initial=0))
    yield [
        e
        for e in page.elements
        if e.has_title and 2 * (offsets[e.end] - offsets[e.start]) > offsets[-1]
    ][:1]


def _coverage(page: Outline, elements: list[Element]) -> Iterator[int]:
    """Count the ``elements`` that span each fragment."""
    deltas = [0] * (len(page.fragments) + 1)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.end] -= 1
    return accumulate(deltas)


def _is_boilerplate(element: Element, page: Outline) -> bool:
    is_page_wrapper = element.has_main or (
        element.has_title and 2 * element.n_chars > page.n_chars
    )
    if is_page_wrapper or element.name in _PROTECTED_TAGS:
        return False
    if element.name in _BOILERPLATE_TAGS:
        return True
    attributes = {
        name.lower(): value
        for name, value in _ATTRIBUTE_PATTERN.findall(element.attributes)
    }
    labels = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    words = {word.lower() for word in _LABEL_WORD_PATTERN.findall(labels)}
    if "hidden" in attributes or words & _BOILERPLATE_KEYWORDS:
        return True
    return not element.in_article and (
        _is_menu(element) or "header" in (element.name, *words)
    )


def _is_menu(element: Element) -> bool:
    is_mostly_links = (
        element.n_links >= _MENU_LINKS
        and element.n_link_chars >= _MENU_LINK_SHARE * element.n_chars
    )
    return (
        element.is_block
        and is_mostly_links
        and element.longest_unlinked <= _MENU_CAPTION_CHARS
    )
