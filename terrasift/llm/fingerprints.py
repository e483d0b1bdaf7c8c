"""Fingerprint documents with Merkle trees: equal root hashes mean equal texts, and differing subtrees locate edits.

The tree levels are document, section, paragraph and sentence. Every node is a struct of its SHA-256 ``hash``, its
``n_chars`` and, except for leaves, its ``children``. The leaves cover the text exactly, including whitespace. Only
built-in Spark functions are used, and building a tree requires no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    flatten,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from terrasift.llm.documents import bind, with_derived_columns

LEVELS = ("document", "section", "paragraph", "sentence")

# A paragraph is one line, and a sentence ends at terminal punctuation. Both include their trailing whitespace.
_PARAGRAPH_PATTERN = r"(?s)(?=.)[^\n]*+\s*+"
_SENTENCE_PATTERN = r"(?s).+?(?:[.!?]\s++|[。！？]\s*+|\z)"
_HEADING_PATTERN = r"\A#{1,6} "
# Content-defined chunking: a section starts at a Markdown heading or at a paragraph whose hash sorts below this bound
# (one in four). Boundaries do not depend on position, so inserting a paragraph leaves all other sections unchanged.
_SECTION_START_HASH_BOUND = "4"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` of ``text`` and its root hash as ``fingerprint``, replacing columns of those names.

    Null text is treated as empty, giving a root with no children. Duplicate rows are kept, and long texts are not
    truncated.
    """
    return with_derived_columns(
        docs,
        merkle_tree(col("text")),
        lambda tree: {"fingerprint": tree["hash"], "tree": tree},
    )


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of ``text`` and return its root node. Null is treated as empty."""

    def build_root(paragraph_texts: Column) -> Column:
        return bind(
            transform(paragraph_texts, _build_paragraph_node),
            lambda nodes: _build_parent_node(
                "document", _build_section_nodes(paragraph_texts, nodes)
            ),
        )

    return bind(
        _split_by_pattern(coalesce(text, lit("")), _PARAGRAPH_PATTERN), build_root
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct node hashes: 1 only for equal texts, 0 if no leaf is shared."""
    hashes = array(
        *(array_distinct(_subtree_hashes(root, len(LEVELS))) for root in (tree, other))
    )
    return bind(
        hashes,
        lambda pair: 2 * size(array_intersect(pair[0], pair[1])) / size(flatten(pair)),
    )


def first_difference(tree: Column, other: Column) -> Column:
    """Return the 0-based code point offset of the first differing subtree, or null if the texts are equal.

    The texts match up to that offset and diverge within the same paragraph. Only one path from the root is traversed.
    """
    return when(
        tree["hash"] != other["hash"], _common_prefix_chars(tree, other, len(LEVELS))
    )


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Find the sentences added to or removed from each document between two outputs of ``fingerprint_documents``.

    Returns ``doc_id``, the ``fingerprint`` of the version containing the sentence, ``change`` (``removed`` or
    ``added``), its ``path`` (0-based section, paragraph and sentence indices) and its ``start`` and ``end`` in code
    points. Only the trees are read. At each level, nodes present in both versions are pruned and the rest are expanded.

    Moved text is not reported as a change. Duplicate rows count once, different texts with the same id are pooled, and
    rows with a null id are dropped because they cannot be matched. A document present on only one side is reported as
    entirely removed or added.
    """

    def select_roots(docs: DataFrame, change: str) -> DataFrame:
        return docs.where(col("doc_id").isNotNull()).select(
            "doc_id",
            col("tree.hash").alias("fingerprint"),
            lit(change).alias("change"),
            array().cast("array<int>").alias("path"),
            lit(0).cast("bigint").alias("start"),
            col("tree").alias("node"),
        )

    nodes = (
        select_roots(old, "removed")
        .union(select_roots(new, "added"))
        .dropDuplicates(["doc_id", "fingerprint", "change"])
    )
    for _ in LEVELS[1:]:
        nodes = _explode_children(_find_unmatched_nodes(nodes))
    return (
        _find_unmatched_nodes(nodes)
        .withColumn("end", col("start") + col("node.n_chars"))
        .drop("node")
    )


def _split_by_pattern(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _digest(level: str, content: Column) -> Column:
    """Hash ``content`` prefixed with its level name, so that text cannot collide with a list of child hashes."""
    return sha2(concat(lit(f"{level}:"), content), 256).alias("hash")


def _total_chars(nodes: Column) -> Column:
    return aggregate(nodes, lit(0), lambda acc, node: acc + node["n_chars"])


def _build_parent_node(level: str, children: Column) -> Column:
    def build_node(nodes: Column) -> Column:
        digest = _digest(level, array_join(nodes["hash"], ""))
        return struct(
            digest, _total_chars(nodes).alias("n_chars"), nodes.alias("children")
        )

    return bind(children, build_node)


def _build_paragraph_node(text: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return struct(_digest("sentence", sentence), length(sentence).alias("n_chars"))

    return _build_parent_node(
        "paragraph", transform(_split_by_pattern(text, _SENTENCE_PATTERN), build_leaf)
    )


def _build_section_nodes(paragraph_texts: Column, paragraphs: Column) -> Column:
    def get_section_start(paragraph: Column, index: Column) -> Column:
        is_start = (
            (index == 0)
            | (paragraph["hash"] < _SECTION_START_HASH_BOUND)
            | get(paragraph_texts, index).rlike(_HEADING_PATTERN)
        )
        return when(is_start, index + 1)

    def build_sections(starts: Column) -> Column:
        def build_section(start: Column, index: Column) -> Column:
            end = coalesce(get(starts, index + 1), size(paragraphs) + 1)
            return _build_parent_node(
                "section", F.slice(paragraphs, start, end - start)
            )

        return transform(starts, build_section)

    return bind(array_compact(transform(paragraphs, get_section_start)), build_sections)


def _subtree_hashes(node: Column, height: int) -> Column:
    """Return the hashes of ``node`` and all its descendants."""
    children = node["children"]
    descendant_hashes = (
        children["hash"]
        if height == 2
        else flatten(
            transform(children, lambda child: _subtree_hashes(child, height - 1))
        )
    )
    return array_append(descendant_hashes, node["hash"])


def _common_prefix_chars(node: Column, other: Column, height: int) -> Column:
    if height == 1:
        return lit(0)
    children = node["children"]
    other_children = other["children"]
    hash_matches = zip_with(
        children["hash"],
        other_children["hash"],
        lambda left, right: left.eqNullSafe(right),
    )

    def count_prefix_chars(index: Column) -> Column:
        child_prefix_chars = _common_prefix_chars(
            get(children, index), get(other_children, index), height - 1
        )
        return _total_chars(F.slice(children, 1, index)) + coalesce(
            child_prefix_chars, lit(0)
        )

    return bind(array_position(hash_matches, False).cast("int") - 1, count_prefix_chars)


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes with no match in the other version. The k-th occurrences of a hash on each side are matched."""
    window = Window.partitionBy("doc_id", "node.hash").orderBy("start", "fingerprint")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_added = col("change") == "added"

    def count_surplus(is_same_side: Column) -> Column:
        return count_if(is_same_side).over(running_window) - count_if(
            ~is_same_side
        ).over(full_window)

    with_surplus = nodes.withColumn(
        "surplus",
        when(is_added, count_surplus(is_added)).otherwise(count_surplus(~is_added)),
    )
    return with_surplus.where(col("surplus") > 0).drop("surplus")


def _explode_children(nodes: DataFrame) -> DataFrame:
    version_keys = ["doc_id", "fingerprint", "change"]
    n_chars = col("node.n_chars")
    offset_in_parent = (
        F.sum(n_chars).over(Window.partitionBy(*version_keys, "start").orderBy("index"))
        - n_chars
    )
    exploded = nodes.select(
        *version_keys,
        "path",
        "start",
        posexplode("node.children").alias("index", "node"),
    )
    position_columns = {
        "path": array_append("path", col("index")),
        "start": col("start") + offset_in_parent,
    }
    return exploded.withColumns(position_columns).drop("index")
