"""Main text of web pages, told from menus, notices and other template parts by a style tree of each site.

The trees of all pages of a host are merged: elements with the same path are one
node. A node is important if its children (presentation) or its text (content) vary
from page to page, measured by the entropy of their distribution. Template parts come
in few versions, so their entropy is low, and pages lose these branches. A second
tree, merged over all hosts, judges hosts with few pages. What the markup itself
declares as navigation, advert, form or comments goes in any case.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.llm.common import stored
from housegap.llm.page_blocks import Page
from housegap.llm.url_rules import address_parts
from housegap.session import ship_package
from housegap.sources.tables import read_table

#: A branch goes if its importance is under this share of the tree's most important node.
LEAST_SHARE = 0.7
#: Within an element declared as the page's text, only nearly constant branches go.
LEAST_SHARE_IN_TEXT = 0.2
#: Nodes found on fewer pages, or on a smaller share of a host's pages, aren't judged by that tree.
MIN_PAGES = 10
MIN_SHARE = 0.01

#: Elements that hold the main text, and elements that don't belong to it. A header may be that of an article.
TEXT_TAGS = {"article", "main"}
OTHER_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav", "search"}
#: Roles, ids and classes of other parts; a word may go on after a hyphen, as in comment-list.
OTHER_PARTS = re.compile(
    r" (ads?|advert|advertisement|sponsored|promo|banner|comments?|respond|disqus|replies|reviews|cookies?|consent|gdpr|notice"
    r"|alert|alertdialog|dialog|popup|modal|newsletter|subscribe|sidebar|complementary|nav|navbar|navigation|menu|breadcrumbs?"
    r"|pagination|pager|footer|contentinfo|share|sharing|social|related|search|login|skip)(?=[ _-]|$)")

_FEATURES = "site string, node long, kind int, value long"


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each page holds at each node: 0 the sequence of children, 1 the text."""
    for pdf in batches:
        rows = []
        for site, html in zip(pdf["site"], pdf["html"]):
            page, texts = Page(html), {}
            for node, text in page.blocks:
                texts[node] = xxhash.xxh3_64_intdigest(text, texts.get(node, 0)) >> 1
            rows += [(site, node, 0, shape) for node, shape in page.shapes.items()]
            rows += [(site, node, 1, value) for node, value in texts.items()]
        yield pd.DataFrame(rows, columns=["site", "node", "kind", "value"])


def _importance(counts: DataFrame, *tree: str) -> DataFrame:
    """Rows (tree..., nodes, values, top): importance from 0 to 1 of the nodes that many pages have, and its maximum."""
    n = F.col("n")
    pages = F.sum("n")
    entropy = F.when(pages > 1, 1 - F.sum(n * F.log(n)) / pages / F.log(pages)).otherwise(1)
    kinds = counts.groupBy(*tree, "node", "kind").agg(pages.alias("pages"), entropy.alias("entropy"))
    nodes = kinds.groupBy(*tree, "node").agg(F.max("pages").alias("pages"), F.max("entropy").alias("value"))
    most = nodes.groupBy(*tree).agg(F.max("pages").alias("all_pages"))
    held = nodes.join(most, list(tree)) if tree else nodes.withColumn("all_pages", most.select("all_pages").scalar())
    judged = held.filter((F.col("pages") >= MIN_PAGES) & (F.col("pages") >= MIN_SHARE * F.col("all_pages")))
    return judged.groupBy(*tree).agg(F.collect_list(F.struct("node", "value")).alias("known"), F.max("value").alias("top")).select(
        *tree, F.col("known.node").alias("nodes"), F.col("known.value").alias("values"), "top")


def _is_other_part(label: str, in_text: bool) -> bool:
    name = label.partition(" ")[0]
    if name in ("", "html", "body"):
        return False
    return name in OTHER_TAGS or (name == "header" and not in_text) or OTHER_PARTS.search(label) is not None


def page_text(html: str, trees: list[dict[int, float]]) -> str:
    """Text of a page without its unimportant branches; each tree maps nodes to their share of its top importance."""
    page = Page(html)
    # A branch is as important as the most important node in it.
    shares = {node: min([tree.get(node, 1.0) for tree in trees], default=1.0) for node in page.nodes}
    holds_text, holds_title = set(), set()
    for node, (parent, label) in reversed(page.nodes.items()):
        shares[parent] = max(shares[parent], shares[node])
        name = label.partition(" ")[0]
        if node in holds_text or (name in TEXT_TAGS and not OTHER_PARTS.search(label)):
            holds_text.add(parent)
        if node in holds_title or name == "h1":
            holds_title.add(parent)
    gone, in_text = set(), set()
    for node, (parent, label) in page.nodes.items():
        name = label.partition(" ")[0]
        # An element around the whole text is a frame, whatever its name says.
        frame = node in holds_text or (name == "form" and node in holds_title)
        if parent in in_text or (name in TEXT_TAGS):
            in_text.add(node)
        least = LEAST_SHARE_IN_TEXT if node in in_text else LEAST_SHARE
        if (parent in gone and node) or shares[node] < least or (not frame and _is_other_part(label, node in in_text)):
            gone.add(node)
    return "\n".join(text for node, text in page.blocks if node not in gone)


def _extractor(everywhere: dict[int, float]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sites, texts = {}, []
            for site, html, nodes, shares in zip(pdf["site"], pdf["html"], pdf["nodes"], pdf["shares"]):
                if site not in sites:
                    sites[site] = {} if nodes is None else dict(zip(nodes.tolist(), shares.tolist()))
                texts.append(page_text(html, [sites[site], everywhere]))
            yield pdf[["page_id", "url"]].assign(text=pd.Series(texts, dtype=object))

    return extract


def main_text(pages: DataFrame) -> DataFrame:
    """One row (page_id, url, text, n_chars) per row of ``pages`` (page_id, url, html).

    Blocks of the main text stand in page order, one per line, with character
    references decoded and white space within a block turned into one space. n_chars
    counts code points. Pages that are null, empty or hold no main text give an empty
    text. Repeated rows give repeated results, and count as pages of their own in
    the style trees; where all pages of a host are alike, that host's tree decides nothing.
    """
    ship_package(pages.sparkSession)
    source = pages.select("page_id", "url", address_parts(F.col("url"))[0].alias("site"), F.coalesce("html", F.lit("")).alias("html"))
    counts = stored(source.select("site", "html").mapInPandas(_features, _FEATURES)
                    .groupBy("site", "node", "kind", "value").agg(F.count("*").alias("n")), "page-features")
    shares = F.transform("values", lambda v: F.when(F.col("top") > 0, v / F.col("top")).otherwise(1.0)).alias("shares")
    sites = stored(_importance(counts, "site").select("site", "nodes", shares), "page-sites")
    joint = _importance(counts.groupBy("node", "kind", "value").agg(F.sum("n").alias("n")))
    everywhere = {node: share for row in joint.select("nodes", shares).collect() for node, share in zip(*row)}
    return (source.join(sites, "site", "left").mapInPandas(_extractor(everywhere), "page_id long, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))


def extracted_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of the whole pages table."""
    return main_text(read_table(spark, root, "pages"))
