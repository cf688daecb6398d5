"""Token counts that follow edits without encoding a document again.

A document is cut into leaves at places where the tokenizer always starts a new
word, and a binary tree over the leaves holds sums of characters and tokens. An
edit re-encodes the leaves it touches and updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.packing import load_encoder

LEAF_CHARS = 256


def leaf_ends(text: str) -> list[int]:
    """Ends of the leaves of ``text``: before a space that follows a non-space.

    No pre-token spans such a place, so leaves can be encoded one by one.
    """
    ends, at = [], LEAF_CHARS
    while (at := text.find(" ", at)) > 0:
        if text[at - 1].isspace():
            at += 1
        else:
            ends.append(at)
            at += LEAF_CHARS
    return [*ends, len(text)]


@dataclass
class CountTree:
    """Sums over leaves: node i covers 2i and 2i + 1, leaves begin at ``len(tokens) // 2``."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, leaves: list[tuple[int, int]]) -> CountTree:
        width = 1
        while width < len(leaves):
            width *= 2
        padded = [*leaves, *[(0, 0)] * (width - len(leaves))]
        tree = cls([0] * width + [c for c, _ in padded], [0] * width + [t for _, t in padded])
        for i in range(width - 1, 0, -1):
            tree._add_up(i)
        return tree

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds character ``position``, and where it begins."""
        i, begin, half = 1, 0, len(self.tokens) // 2
        while i < half:
            i *= 2
            if position >= begin + self.chars[i] and self.chars[i + 1]:
                begin += self.chars[i]
                i += 1
        return i, begin

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        self.chars[leaf], self.tokens[leaf] = chars, tokens
        while leaf > 1:
            leaf //= 2
            self._add_up(leaf)

    def leaves(self) -> list[tuple[int, int]]:
        half = len(self.tokens) // 2
        return [(c, t) for c, t in zip(self.chars[half:], self.tokens[half:]) if c]


def count_tree(text: str, count) -> CountTree:
    """The tree of ``text``; ``count`` gives the number of tokens of a string."""
    ends = leaf_ends(text)
    return CountTree.of([(e - b, count(text[b:e])) for b, e in zip([0, *ends], ends)])


def edit(text: str, tree: CountTree, at: int, removed: int, added: str, count) -> tuple[str, CountTree, int]:
    """Replace ``removed`` characters at ``at`` by ``added``.

    Returns the new text, its tree and how many characters were encoded again:
    the leaves from the one before the edit to the one after it, whose ends no
    edit inside them can move. Positions beyond the text mean its end.
    """
    at = min(max(at, 0), len(text))
    stop = min(at + max(removed, 0), len(text))
    first, begin = tree.leaf_at(max(at - 1, 0))
    last, last_begin = tree.leaf_at(min(stop + 1, max(len(text) - 1, 0)))
    end = last_begin + tree.chars[last]
    region = text[begin:at] + added + text[stop:end]
    half = len(tree.tokens) // 2
    ends = leaf_ends(region)
    fresh = [(e - b, count(region[b:e])) for b, e in zip([0, *ends], ends)]
    if len(fresh) <= last - first + 1:
        for i, leaf in enumerate(range(first, last + 1)):
            tree.put(leaf, *(fresh[i] if i < len(fresh) else (0, 0)))
    else:  # the region outgrew its leaves: other leaves keep their counts
        slots = list(zip(tree.chars[half:], tree.tokens[half:]))
        slots[first - half : last - half + 1] = fresh
        tree = CountTree.of([s for s in slots if s[0]] or [(0, 0)])
    return text[:at] + added + text[stop:], tree, len(region)


LEAVES = "array<struct<chars: int, tokens: int>>"
EDITED = f"doc_id bigint, tokens_before bigint, tokens_after bigint, chars_encoded_again bigint, text string, leaves {LEAVES}"


def stored_tree(text: str, leaves, count) -> CountTree:
    """The tree over ``leaves``, or a fresh one where they are missing or do not span ``text``."""
    if leaves is not None and all(leaf is not None for leaf in leaves):
        pairs = [(leaf["chars"], leaf["tokens"]) for leaf in leaves]
        if all(c and t is not None for c, t in pairs) and sum(c for c, _ in pairs) == len(text):
            return CountTree.of(pairs)
    return count_tree(text, count)


def count_edited(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token counts of every document before and after its edits.

    ``docs`` has doc_id, text and edits: an array of structs ``at int, removed
    int, added string``, applied in order, with positions in the text as it is
    then. NULL text is empty, and NULL edits are none.

    The result also holds the edited text and the leaves of its tree. Given
    back as columns ``text`` and ``leaves`` with the next edits, they spare
    encoding the whole text; the leaves must be those of that text.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(ranks)

        def count(text: str) -> int:
            return len(encoder.encode(text)) if text else 0

        for batch in batches:
            out = []
            for doc_id, text, edits, leaves in zip(batch["doc_id"], batch["text"], batch["edits"], batch["leaves"]):
                text = text or ""
                tree = stored_tree(text, leaves, count)
                before, again = tree.tokens[1], 0
                for change in edits if edits is not None else []:
                    if change is not None:
                        at, removed, added = (change[k] for k in ("at", "removed", "added"))
                        text, tree, encoded = edit(text, tree, at or 0, removed or 0, added or "", count)
                        again += encoded
                kept = [{"chars": c, "tokens": t} for c, t in tree.leaves()]
                out.append((doc_id, before, tree.tokens[1], again, text, kept))
            names = ["doc_id", "tokens_before", "tokens_after", "chars_encoded_again", "text", "leaves"]
            yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    leaves = F.col("leaves") if "leaves" in docs.columns else F.lit(None)
    return docs.select("doc_id", "text", "edits", leaves.cast(LEAVES).alias("leaves")).mapInPandas(run, EDITED)
