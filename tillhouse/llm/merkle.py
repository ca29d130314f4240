"""Fingerprint documents with Merkle trees: root hashes test for equality and subtree hashes locate edits.

A paragraph is a line plus any blank lines that follow it. Its sentences are the leaves, which cover every character,
so edits can be located even in a single-paragraph text. A section ends before a Markdown heading or after a paragraph
selected by its hash (content-defined chunking). Boundaries therefore do not depend on position, and an insertion
affects only its own section. Trees store no text, and old versions of a document do not need to be retained.
"""

import re
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterable, Sequence
from hashlib import blake2b
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.tasks import map_texts, prepare_session

HASH_BYTES = 16
MEAN_SECTION_PARAGRAPHS = 8

_PARAGRAPH = re.compile(r"[^\n]*\n(?:[ \t\r\n]*\n)?")
# A sentence ends at terminal punctuation followed by spaces, at full-width punctuation, or with its paragraph.
_SENTENCE = re.compile(r"(?=.)(?:[^.!?。！？]++|[.!?](?! ))*+.? *", re.DOTALL)
_TREE_TYPE = (
    "root string, sections binary, section_sizes array<int>, paragraphs binary, paragraph_sizes array<int>, "
    "sentences binary, sentence_sizes array<int>"
)
_EDIT_TYPE = "struct<old_start: int, old_end: int, new_start: int, new_end: int>"


class Tree(NamedTuple):
    """A hex root hash, plus each level's concatenated hashes and node sizes (in paragraphs, sentences, characters)."""

    root: str
    sections: bytes
    section_sizes: list[int]
    paragraphs: bytes
    paragraph_sizes: list[int]
    sentences: bytes
    sentence_sizes: list[int]

    def levels(self) -> list[tuple[bytes, list[int]]]:
        """Return each level's hashes and its nodes' offsets into the level below, from the top down."""
        hashes = self.sections, self.paragraphs, self.sentences
        sizes = self.section_sizes, self.paragraph_sizes, self.sentence_sizes
        return [
            (level, list(accumulate(counts, initial=0)))
            for level, counts in zip(hashes, sizes)
        ]


def merkle_tree(text: Column | str = "text") -> Column:
    """Build a text's Merkle tree as a ``Tree`` struct. Roots match only for equal texts; null is treated as empty."""
    return map_texts(
        text,
        lambda texts: list(map(_build_tree, texts.to_numpy(zero_copy_only=False))),
        _TREE_TYPE,
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Compute each document's ``fingerprint`` (the root hash) and full ``tree``, without a shuffle.

    Texts are never truncated, and null text is treated as empty. Returns one row per input row, including rows with
    null or duplicate ids. Other columns are ignored, and empty input produces an empty result.
    """
    trees = documents.select("doc_id", merkle_tree().alias("tree"))
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Return the similarity (``likeness``) of two trees and the ``edits`` between them, or null if either is null.

    Similarity is the fraction of both texts' characters that belong to sentences they share in the same order.
    It is 1 only for equal texts. After appending a newline to both texts, replacing each edit's character range
    ``[old_start, old_end)`` with ``[new_start, new_end)`` transforms the old text into the new one.
    """
    prepare_session(SparkSession.active())
    edit_fields = [
        (name, pa.int32()) for name in ("old_start", "old_end", "new_start", "new_end")
    ]
    arrow_type = pa.struct(
        {"likeness": pa.float64(), "edits": pa.list_(pa.struct(edit_fields))}
    )

    def compare_batch(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = zip(old_trees.to_pylist(), new_trees.to_pylist())
        return pa.array(
            [old and new and _compare(Tree(**old), Tree(**new)) for old, new in pairs],
            arrow_type,
        )

    return F.arrow_udf(
        compare_batch, f"struct<likeness: double, edits: array<{_EDIT_TYPE}>>"
    )(old, new)


def _hash(level: bytes, content: bytes) -> bytes:
    """Hash content with per-level domain separation, so text cannot be mistaken for a list of child hashes."""
    return blake2b(content, digest_size=HASH_BYTES, person=level).digest()


def _build_tree(text: str) -> Tree:
    # Append a newline so the last paragraph is parsed the same way as if more text followed it.
    paragraphs = _PARAGRAPH.findall(text + "\n")
    sentences = list(map(_SENTENCE.findall, paragraphs))
    sentence_hashes = [
        _hash(b"sentence", sentence.encode())
        for sentence in chain.from_iterable(sentences)
    ]
    paragraph_sizes = list(map(len, sentences))
    paragraph_hashes = _parent_hashes(b"paragraph", sentence_hashes, paragraph_sizes)
    section_starts = [
        index
        for index, paragraph in enumerate(paragraphs)
        if index == 0
        or paragraph.startswith("#")
        or paragraph_hashes[index - 1][0] % MEAN_SECTION_PARAGRAPHS == 0
    ]
    section_sizes = [
        end - start for start, end in pairwise([*section_starts, len(paragraphs)])
    ]
    section_hashes = b"".join(
        _parent_hashes(b"section", paragraph_hashes, section_sizes)
    )
    return Tree(
        root=_hash(b"root", section_hashes).hex(),
        sections=section_hashes,
        section_sizes=section_sizes,
        paragraphs=b"".join(paragraph_hashes),
        paragraph_sizes=paragraph_sizes,
        sentences=b"".join(sentence_hashes),
        sentence_sizes=list(map(len, chain.from_iterable(sentences))),
    )


def _parent_hashes(
    level: bytes, children: list[bytes], sizes: Iterable[int]
) -> list[bytes]:
    """Compute one parent hash for each group of consecutive child hashes."""
    return [
        _hash(level, b"".join(children[start:end]))
        for start, end in pairwise(accumulate(sizes, initial=0))
    ]


def _compare(old: Tree, new: Tree) -> tuple[float, list[tuple[int, int, int, int]]]:
    """Diff two trees by section, paragraph and sentence, descending only into nodes whose hashes differ."""
    if old.root == new.root:
        return 1.0, []
    diffs = [(range(len(old.section_sizes)), range(len(new.section_sizes)))]
    for (old_hashes, old_offsets), (new_hashes, new_offsets) in zip(
        old.levels(), new.levels()
    ):
        diffs = [
            (_child_range(removed, old_offsets), _child_range(added, new_offsets))
            for old_range, new_range in diffs
            for removed, added in _diff_ranges(
                old_hashes, old_range, new_hashes, new_range
            )
        ]
    changed_chars = sum(
        len(old_range) + len(new_range) for old_range, new_range in diffs
    )
    edits = [
        (old_range.start, old_range.stop, new_range.start, new_range.stop)
        for old_range, new_range in diffs
    ]
    return (
        1 - changed_chars / (sum(old.sentence_sizes) + sum(new.sentence_sizes)),
        edits,
    )


def _child_range(nodes: range, child_offsets: Sequence[int]) -> range:
    return range(child_offsets[nodes.start], child_offsets[nodes.stop])


def _diff_ranges(
    old_hashes: bytes, old: range, new_hashes: bytes, new: range
) -> list[tuple[range, range]]:
    """Align two node ranges by hash and return the unmatched ranges as (removed, added) pairs."""
    nodes_by_hash = defaultdict(deque)
    for node in new:
        nodes_by_hash[new_hashes[node * HASH_BYTES : (node + 1) * HASH_BYTES]].append(
            node
        )
    candidates = (
        (
            node,
            nodes_by_hash.get(old_hashes[node * HASH_BYTES : (node + 1) * HASH_BYTES]),
        )
        for node in old
    )
    matches = _longest_increasing_subsequence(
        [(node, queue.popleft()) for node, queue in candidates if queue]
    )
    anchors = pairwise([(old.start - 1, new.start - 1), *matches, (old.stop, new.stop)])
    gaps = [
        (range(left[0] + 1, right[0]), range(left[1] + 1, right[1]))
        for left, right in anchors
    ]
    return [(removed, added) for removed, added in gaps if removed or added]


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of pairs with increasing second values, using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
