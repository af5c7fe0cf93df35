"""Document fingerprints: Merkle trees over phrases, paragraphs and sections.

A text's leaves are its phrases, cut after punctuation, line ends and some
frequent or rare characters, so that texts without punctuation or blanks have
several leaves too. What ends a phrase is only what stands there, so an edit
moves no other border. Only a text that repeats one character has a single leaf
however long it is. The phrases of a line make a paragraph, and paragraphs make sections: a section ends
with a paragraph whose digest starts with a zero, so an insertion moves no
later border. Each node is the digest of its children's digests. Equal roots
mean equal texts; where roots differ, the differing branches lead to the edit.

Everything is a Spark SQL expression. A level's digests are joined to one string
and cut where the next level's nodes end, which takes time in proportion to
the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A phrase ends after a blank that follows ASCII punctuation or a word in -d or -n, after East Asian punctuation and frequent
# Chinese and Japanese characters, and after a few characters that are rare in words but not in codes and numbers.
# The range before && settles most characters at once.
_PHRASE_END = r"(?<=[\nQZqz7]|[.!?;:,|dn] |[　-￿&&[。，、！？；：的了是在和有のはをに]])"
_PARAGRAPH_END = r"(?<=\n)"
_SECTION_END = r"(?<=\b0[0-9a-f]{15} )"
#: Hex digits of a phrase in a fingerprint; digests in the tree have 16.
_LEAF_DIGITS = 8


def _digest(text: Column, digits: int = 16) -> Column:
    return F.substring(F.sha2(text, 256), 1, digits)


def _cut(text: Column, end: str) -> Column:
    return F.array_remove(F.split(text, end), "")


def with_tree(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the tree of a text column, a struct of ``root`` and the digests of ``sections``, ``paragraphs`` and ``leaves``.

    A missing text has the tree of an empty one: no branches.
    """
    phrases = _cut(F.coalesce(F.col(text), F.lit("")), _PHRASE_END)
    marked = F.transform(phrases, lambda p: F.concat(_digest(p), F.when(p.endswith("\n"), "\n").otherwise(" ")))
    return (
        docs.withColumn("_leaves", F.array_join(marked, ""))
        .withColumn("_paragraphs", F.transform(_cut(F.col("_leaves"), _PARAGRAPH_END), lambda p: F.concat(_digest(p), F.lit(" "))))
        .withColumn("_sections", F.transform(_cut(F.array_join("_paragraphs", ""), _SECTION_END), lambda s: _digest(s)))
        .withColumn(
            name,
            F.struct(
                _digest(F.array_join("_sections", " "), 32).alias("root"),
                F.col("_sections").alias("sections"),
                F.transform("_paragraphs", lambda p: F.rtrim(p)).alias("paragraphs"),
                _cut(F.replace("_leaves", F.lit("\n"), F.lit(" ")), " ").alias("leaves"),
            ),
        )
        .drop("_leaves", "_paragraphs", "_sections")
    )


def fingerprint(tree: Column) -> Column:
    """A tree as one string: its root, a colon, and the first digits of every leaf."""
    return F.concat(tree["root"], F.lit(":"), F.array_join(F.transform(tree["leaves"], lambda x: F.substring(x, 1, _LEAF_DIGITS)), ""))


def marks(tree: Column) -> Column:
    """The leaves as they stand in a fingerprint, as numbers."""
    return F.transform(tree["leaves"], lambda x: F.conv(F.substring(x, 1, _LEAF_DIGITS), 16, 10).cast("bigint"))


def likeness(root: Column, leaves: Column, other_root: Column, other_leaves: Column) -> Column:
    """Share of leaves (or of their marks) that two texts have in common, from 0 to 1; equal roots give 1."""
    sizes = F.size(F.array_distinct(leaves)) + F.size(F.array_distinct(other_leaves))
    shared = F.size(F.array_intersect(leaves, other_leaves)) * 2.0
    return F.when(root == other_root, 1.0).when(sizes == 0, 0.0).otherwise(shared / sizes)


def changed_branches(tree: Column, other: Column) -> Column:
    """Where a text differs from another: numbers (from 0) of its paragraphs that the other lacks."""
    numbered = F.transform(tree["paragraphs"], lambda p, i: F.when(~F.array_contains(other["paragraphs"], p), i))
    return F.when(tree["root"] == other["root"], F.array().cast("array<int>")).otherwise(F.array_compact(numbered))


def compare_texts(df: DataFrame, text: str, other: str) -> DataFrame:
    """Fingerprint two versions of a text and tell how alike they are.

    Adds to every row of ``df``: ``tree`` and ``other_tree``, their ``marks`` and ``other_marks``,
    ``fingerprint`` and ``other_fingerprint``, and ``near``, the likeness of the two.
    Columns of these names are replaced. Missing texts count as empty. Very long texts are handled whole.
    """
    one, two = F.col("tree"), F.col("other_tree")
    # Columns of their own, so that the marks are computed once for all uses.
    trees = with_tree(with_tree(df, text, "tree"), other, "other_tree").withColumns({"marks": marks(one), "other_marks": marks(two)})
    return trees.withColumns({
        "fingerprint": fingerprint(one),
        "other_fingerprint": fingerprint(two),
        "near": likeness(one["root"], F.col("marks"), two["root"], F.col("other_marks")),
    })
