"""Main-text extraction with a site style tree (Yi, Liu and Li, KDD 2003).

The pages of a host are merged into one tree, in which a *node* represents the elements that share a
DOM path. Template content is the same on every page, so a node's importance is measured by two
entropies: that of its *styles* (the layouts of its children) and that of its text blocks. For each
page, these scores are aggregated bottom-up and low-importance subtrees are pruned.

Entropy alone cannot handle rotating adverts, comment threads or single-page hosts, so an element's
importance is also scaled by markup hints and link density.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    ln,
    lower,
    regexp_extract,
    sha2,
    struct,
    when,
    xxhash64,
)

from seafret import settings
from seafret.llm.html_blocks import Block, Element, parse_html
from seafret.llm.tables import materialise
from seafret.llm.words import iter_slices_by_bytes
from seafret.settings import Setting

MIN_IMPORTANCE = 0.3

# Trees with at most this many nodes are attached in full to each page of their host. For larger
# trees, a join looks up only the nodes of each page. Both strategies produce the same text.
TREE_ROW_NODES = Setting("spark.seafret.llm.treeRowNodes", 1000)

# Fraction of a subtree's importance that comes from its content rather than its layout.
_ATTENUATION_FACTOR = 0.9
_OUTSIDE_ARTICLE_WEIGHT = 0.2

# Tags, and keywords in ids, classes and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright footer header hidden masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies share"
    " sidebar social sponsor sponsored subscribe toolbar".split()
)
# Names such as "has-sidebar" describe the surrounding layout, not the element itself.
_QUALIFIERS = frozenset("has no with without overflow tag category".split())

_NODE_BYTES = 48
_FEATURE_ARROW_SCHEMA = pa.schema(
    {
        "site": pa.int64(),
        "node": pa.int64(),
        "is_style": pa.bool_(),
        "feature": pa.int64(),
        "n_chars": pa.int64(),
        "n_pages": pa.int64(),
    }
)
_FEATURE_SCHEMA = (
    "site long, node long, is_style boolean, feature long, n_chars long, n_pages long"
)
_ROOT = 0

Importances = dict[int, tuple[float, float]]


def build_style_trees(pages: DataFrame) -> DataFrame:
    """Build a style tree for each host in ``pages`` (url, html).

    Return one row per ``site`` (a hash of the host) and ``node`` that occurs on multiple pages.
    ``presentation`` is the entropy of the node's styles. ``content`` is 1 minus the entropy of its
    text's distribution across pages, averaged per character. Both use the host's page count as the
    log base, so 0 means identical on all pages and 1 means different on every page.
    """
    features = (
        _with_site(pages.select("url", "html"))
        .dropna()
        .select("site", "html")
        .mapInArrow(_count_features, _FEATURE_SCHEMA)
        .groupBy("site", "node", "is_style", "feature", "n_chars")
        .agg(F.sum("n_pages").alias("n"))
    )
    style_count = when(col("is_style"), col("n"))
    char_count = when(~col("is_style"), col("n") * col("n_chars"))
    nodes = features.groupBy("site", "node").agg(
        F.sum(style_count).alias("n_pages"),
        (F.sum(style_count * ln("n")) / F.sum(style_count)).alias("style_spread"),
        (F.sum(char_count * ln("n")) / F.sum(char_count)).alias("text_spread"),
    )
    nodes = materialise(nodes.filter(col("n_pages") > 1))
    sites = nodes.filter(col("node") == _ROOT).select(
        "site", col("n_pages").alias("site_pages")
    )
    presentation = (ln("n_pages") - col("style_spread")) / ln("site_pages")
    content = 1 - coalesce("text_spread", lit(0)) / ln("site_pages")
    importances = presentation.alias("presentation"), content.alias("content")
    return materialise(nodes.join(sites, "site").select("site", "node", *importances))


def extract_main_text(
    pages: DataFrame, trees: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Add the main ``text`` to ``pages`` (url, html), using ``trees`` from ``build_style_trees``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null HTML, or HTML without text, gives an empty string. A page that has no host,
    or is its host's only page, is scored on markup alone. The highest-scoring element is always
    retained, so duplicate pages keep their article. Each input row produces one output row, and any
    existing ``text`` column is replaced.
    """

    @arrow_udf("string")
    def extract_texts(
        html_docs: pa.Array, keys: pa.Array, page_trees: pa.Array
    ) -> pa.Array:
        row_by_key = {key: row for row, key in enumerate(keys.to_pylist())}

        @lru_cache(256)
        def get_importances(key: str | None) -> Importances:
            nodes = page_trees[row_by_key[key]].as_py() or []
            return {
                node["node"]: (node["presentation"], node["content"]) for node in nodes
            }

        texts = [
            extract_page_text(html.as_py() or "", get_importances(key), min_importance)
            for html, key in zip(html_docs, keys.to_pylist())
        ]
        return pa.array(texts, pa.string())

    df = _with_site(pages.drop("text").select("url", struct("*").alias("page")))
    text = extract_texts("page.html", "tree_key", "tree").alias("text")
    return _with_trees(df, trees).select("page.*", text)


def extract_page_text(
    html: str, importances: Importances, min_importance: float = MIN_IMPORTANCE
) -> str:
    """Return the text of one page after pruning its low-importance subtrees."""
    elements, blocks = parse_html(html)
    nodes = _hash_element_paths(elements)
    weights = _compute_markup_weights(elements)
    sizes = {
        element: sum(len(block.text) for block in element.blocks)
        for element in elements
    }
    entropies = {
        element: importances.get(nodes[element], (1.0, 1.0)) for element in elements
    }
    scores = {element: weights[element] * entropies[element][1] for element in elements}
    main_element = max(
        elements, key=lambda el: sizes[el] * (scores[el] + weights[el] / 100)
    )
    if weights[main_element]:
        # Duplicate pages also repeat the article's title, lists and tables, so boost those too.
        duplication = 1 - entropies[main_element][1]
        for element in _get_enclosing_article_elements(main_element, elements):
            scores[element] = weights[element] * min(
                1.0, entropies[element][1] + duplication
            )
        scores[main_element] = 1.0

    weighted_sums = {element: sizes[element] * scores[element] for element in elements}
    subtree_sizes, is_retained = dict(sizes), {}
    for element in reversed(elements):
        mean_score = weighted_sums[element] / max(subtree_sizes[element], 1)
        importance = (1 - _ATTENUATION_FACTOR) * entropies[element][
            0
        ] + _ATTENUATION_FACTOR * mean_score
        is_retained[element] = importance >= min_importance or element is main_element
        if element.parent:
            weighted_sums[element.parent] += weighted_sums[element]
            subtree_sizes[element.parent] += subtree_sizes[element]
            main_element = element.parent if element is main_element else main_element
    for element in elements[1:]:
        is_retained[element] &= is_retained[element.parent]

    def is_main_text(block: Block) -> bool:
        return is_retained[block.element] and scores[block.element] >= min_importance

    return "\n".join(block.text for block in blocks if is_main_text(block))


def _get_enclosing_article_elements(
    main_element: Element, elements: list[Element]
) -> set[Element]:
    """Return the subtree of the ``article`` enclosing ``main_element``, or else its own subtree."""
    ancestor = main_element
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    subtree = {ancestor or main_element}
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _with_site(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract("url", r"://([^/?#]*)", 1))
    return pages.withColumn("site", when(host != "", xxhash64(host)))


def _with_trees(df: DataFrame, trees: DataFrame) -> DataFrame:
    """Add a ``tree`` column to ``df`` (site, page) that includes all of the page's recurring nodes.

    Rows with the same ``tree_key`` have the same tree.
    """
    sizes = materialise(
        trees.groupBy("site").agg(count("*").alias("n_nodes")), size_of=trees
    )
    is_small = col("n_nodes") <= TREE_ROW_NODES.of(df.sparkSession)
    n_small_tree_nodes, n_large_sites = sizes.agg(
        F.sum(when(is_small, col("n_nodes"))), count_if(~is_small)
    ).first()
    large_sites = _broadcast_if_small(
        sizes.filter(~is_small).select("site"), n_large_sites
    )
    small_trees = materialise(
        trees.join(large_sites, "site", "left_anti")
        .groupBy("site")
        .agg(_collect_tree())
    )
    small_site_pages = (
        df.join(large_sites, "site", "left_anti")
        .join(_broadcast_if_small(small_trees, n_small_tree_nodes or 0), "site", "left")
        .withColumn("tree_key", col("site").cast("string"))
    )
    if not n_large_sites:
        return small_site_pages
    return small_site_pages.unionByName(
        _with_page_nodes(df.join(large_sites, "site", "left_semi"), trees)
    )


def _with_page_nodes(df: DataFrame, trees: DataFrame) -> DataFrame:
    """Add a ``tree`` column with only the page's own nodes, regardless of the host tree's size."""

    @arrow_udf("array<long>")
    def extract_node_ids(html_docs: pa.Array) -> pa.Array:
        nodes = [
            list(_hash_element_paths(parse_html(html.as_py() or "")[0]).values())
            for html in html_docs
        ]
        return pa.array(nodes, pa.list_(pa.int64()))

    # Use a content hash as the join key: URLs may repeat and row numbers change on task retry.
    content = concat_ws(" ", col("site").cast("string"), "page.html")
    df = df.withColumn("tree_key", sha2(content, 256))
    page_nodes = df.select(
        "tree_key", "site", explode(extract_node_ids("page.html")).alias("node")
    )
    # Materialise so Spark can split partitions skewed by duplicate pages in the final join.
    page_trees = materialise(
        page_nodes.join(trees, ["site", "node"])
        .groupBy("tree_key")
        .agg(_collect_tree())
    )
    # Force a sort-merge join: similar trees compress so well that their on-disk size could trigger
    # an oversized broadcast.
    return df.join(page_trees.hint("merge"), "tree_key", "left")


def _collect_tree() -> Column:
    return collect_set(struct("node", "presentation", "content")).alias("tree")


def _broadcast_if_small(df: DataFrame, n_entries: int) -> DataFrame:
    is_small = n_entries * _NODE_BYTES <= settings.BROADCAST_BYTES.of(df.sparkSession)
    return broadcast(df) if is_small else df


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial page counts for each style and text block of each node."""
    for batch in batches:
        for row_slice in iter_slices_by_bytes(batch["html"]):
            counts = Counter()
            for site, html in zip(*batch[row_slice].to_pydict().values()):
                for element, node in _hash_element_paths(parse_html(html)[0]).items():
                    style = " ".join(map(_signature, element.children))
                    counts[site, node, True, _hash(style), 0] += 1
                    for text in {block.text for block in element.blocks}:
                        counts[site, node, False, _hash(text), len(text)] += 1
            yield pa.record_batch(
                [*zip(*counts), list(counts.values())], schema=_FEATURE_ARROW_SCHEMA
            )


def _hash_element_paths(elements: list[Element]) -> dict[Element, int]:
    """Hash each element's DOM path, numbering siblings that share a signature."""
    nodes, n_seen = {elements[0]: _ROOT}, Counter()
    for element in elements[1:]:
        path = f"{nodes[element.parent]}/{_signature(element)}"
        n_seen[path] += 1
        nodes[element] = _hash(f"{path}/{n_seen[path]}")
    return nodes


def _signature(element: Element) -> str:
    return ".".join(
        [element.tag, *(re.sub(r"\d+", "", name) for name in element.names)]
    )


def _hash(text: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(text.encode(), digest_size=8).digest(), signed=True
    )


def _compute_markup_weights(elements: list[Element]) -> dict[Element, float]:
    """Weight each element's own text from 0 (boilerplate) to 1 (main text) based on the markup."""
    main_elements = [el for el in elements if el.tag == "main"]
    articles = [el for el in elements if el.tag == "article"]
    wrappers = _find_page_wrappers(elements)

    in_boilerplate = {None: False}
    in_article = {None: False}
    for element in elements:
        parent_in_article = in_article[element.parent]
        marked_boilerplate = (
            _is_boilerplate(element, parent_in_article) and element not in wrappers
        )
        in_boilerplate[element] = in_boilerplate[element.parent] or marked_boilerplate
        in_article[element] = parent_in_article or element.tag == "article"

    content_roots = {el for el in articles if not in_boilerplate[el]} or set(
        main_elements
    )
    in_content = {None: not content_roots}
    weights = {}
    for element in elements:
        in_content[element] = in_content[element.parent] or element in content_roots
        location_weight = 1.0 if in_content[element] else _OUTSIDE_ARTICLE_WEIGHT
        weights[element] = 0.0 if in_boilerplate[element] else location_weight
        if element.blocks and not in_article[element]:
            n_chars = sum(len(block.text) for block in element.blocks)
            weights[element] *= (
                1 - sum(block.n_linked for block in element.blocks) / n_chars
            )
    return weights


def _find_page_wrappers(elements: list[Element]) -> set[Element]:
    """Find page-level wrappers, which never count as boilerplate regardless of their markup.

    A wrapper contains the page's ``main``, or all of its text and its ``nav`` or ``article``.
    """

    def iter_ancestors(tag: str) -> Iterator[Element]:
        element = next((el for el in elements if el.tag == tag), elements[0])
        while element := element.parent:
            yield element

    n_blocks = {element: len(element.blocks) for element in elements}
    for element in reversed(elements[1:]):
        n_blocks[element.parent] += n_blocks[element]
    candidates = {*iter_ancestors("nav"), *iter_ancestors("article")}
    return {
        *iter_ancestors("main"),
        *(el for el in candidates if n_blocks[el] == n_blocks[elements[0]]),
    }


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    """Return whether the element's markup identifies it as boilerplate.

    Within an article, a header is exempt because it holds the title, and a nested article is
    treated as a comment.
    """
    markers = {element.tag} & _BOILERPLATE_TAGS
    for name in element.names:
        words = set(re.findall("[a-z]+", name))
        markers |= (
            words & _BOILERPLATE_KEYWORDS if _QUALIFIERS.isdisjoint(words) else set()
        )
    if in_article:
        return element.tag == "article" or bool(markers - {"header"})
    return bool(markers)
