"""Token counts that follow edits without encoding a text again.

A text is cut into leaves of about 256 characters, always between the end of a
word and the space or line end after it. The pre-tokenizer splits there whatever
surrounds it, so leaves encode independently and their counts add up. A segment
tree per document keeps the characters and tokens below every node. An edit finds
its leaves by descending the tree, encodes them again (with a neighbour, if the
edit removed the safe cut between them), and updates the sums above.

Defined results: NULL and empty texts have no tokens; NULL or no edits change
nothing; edits are applied in order of their start and may not overlap; an edit
beyond the end of the text inserts there; an edit with a NULL text deletes; an
empty table gives an empty result. Other columns may have any name.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.tables import map_column, pack

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 256
_LEAF = re.compile(rf"(?s).{{{LEAF_CHARS}}}.*?\S(?=[ \n])|.+")
TREE = "tree struct<capacity:int,chars:array<int>,tokens:array<int>>"

_encodings: dict[str, tiktoken.Encoding] = {}


def _encoding(ranks: bytes, name: str) -> tiktoken.Encoding:
    if name not in _encodings:
        pairs = (line.split() for line in ranks.splitlines() if line)
        _encodings[name] = tiktoken.Encoding(name, pat_str=PATTERN, special_tokens={},
                                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
    return _encodings[name]


def read_ranks(path: str | None = None) -> bytes:
    """A file of byte-pair ranks; by default the one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


class CountTree:
    """Sums of characters and tokens: node 1 is the root, node n has children 2n and 2n + 1, leaves start at ``capacity``."""

    def __init__(self, capacity: int, chars: list[int], tokens: list[int]):
        self.capacity, self.chars, self.tokens = capacity, chars, tokens

    @classmethod
    def of_leaves(cls, chars: list[int], tokens: list[int]) -> CountTree:
        capacity = 1 << max(0, len(chars) - 1).bit_length()
        tree = cls(capacity, *([0] * capacity + x + [0] * (capacity - len(x)) for x in (chars, tokens)))
        tree._sum_above(range(capacity, 2 * capacity))
        return tree

    def _sum_above(self, nodes) -> None:
        above = sorted({n // 2 for n in nodes if n > 1}, reverse=True)
        while above:
            for n in above:
                self.chars[n] = self.chars[2 * n] + self.chars[2 * n + 1]
                self.tokens[n] = self.tokens[2 * n] + self.tokens[2 * n + 1]
            above = sorted({n // 2 for n in above if n > 1}, reverse=True)

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf starts."""
        node, start = 1, 0
        while node < self.capacity:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.capacity, start

    def replace(self, first: int, last: int, chars: list[int], tokens: list[int]) -> CountTree:
        """The tree with new leaves in the places of leaves first to last."""
        room, base = last - first + 1, self.capacity
        if len(chars) > room:  # no free places: lay the leaves out anew, without encoding any
            keep = [i for i in range(base) if self.chars[base + i] and not first <= i <= last]
            at = bisect_right(keep, last)
            both = [[x[base + i] for i in keep[:at]] + new + [x[base + i] for i in keep[at:]]
                    for x, new in ((self.chars, chars), (self.tokens, tokens))]
            return CountTree.of_leaves(*both)
        span = slice(base + first, base + last + 1)
        self.chars[span], self.tokens[span] = (x + [0] * (room - len(x)) for x in (chars, tokens))
        self._sum_above(range(base + first, base + last + 1))
        return self


def _count(text: str, encoding: tiktoken.Encoding) -> tuple[list[int], list[int]]:
    leaves = _LEAF.findall(text)
    return [len(x) for x in leaves], [len(encoding.encode_ordinary(x)) for x in leaves]


def _safe_cut(text: str, at: int) -> bool:
    return at <= 0 or at >= len(text) or (text[at] in " \n" and not text[at - 1].isspace())


def edit_text(text: str, tree: CountTree, edits: list[tuple[int, int, str]],
              encoding: tiktoken.Encoding) -> tuple[str, CountTree, int]:
    """The edited text, its tree, and how many characters were encoded again."""
    encoded = 0
    before = len(text) + 1
    for start, end, new in sorted(edits, reverse=True):  # from the end, so earlier positions stay valid
        start, end = min(max(start, 0), len(text)), min(max(end, start, 0), len(text))
        if end > before:
            raise ValueError("edits overlap")
        before = start
        (first, a), (last, last_start) = tree.find(start), tree.find(max(start, end - 1))
        b = last_start + tree.chars[tree.capacity + last]
        text = text[:start] + new + text[end:]
        b += len(new) - (end - start)
        while not _safe_cut(text, a):
            first, a = tree.find(a - 1)
        while not _safe_cut(text, b):
            last, last_start = tree.find(b - len(new) + (end - start))
            b = last_start + tree.chars[tree.capacity + last] + len(new) - (end - start)
        tree = tree.replace(first, last, *_count(text[a:b], encoding))
        encoded += b - a
    return text, tree, encoded


def count_tokens(docs: DataFrame, ranks: bytes, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """(row, tree) per document: the caller's columns (or ``keep``) packed, and the tree; its root is ``tree.tokens[1]``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoding = _encoding(shared.value, "ranks")
        trees = [CountTree.of_leaves(*_count(t or "", encoding)) for t in texts.to_pylist()]
        return [_tree_array(trees)]

    return map_column(pack(docs, keep, text=text_column), compute, TREE)


def _tree_array(trees: list[CountTree]) -> pa.Array:
    ints = pa.list_(pa.int32())
    return pa.StructArray.from_arrays([pa.array([t.capacity for t in trees], pa.int32()), pa.array([t.chars for t in trees], ints),
                                       pa.array([t.tokens for t in trees], ints)], names=["capacity", "chars", "tokens"])


def recount_tokens(counted: DataFrame, ranks: bytes, text_column: str = "text", tree_column: str = "tree",
                   edits_column: str = "edits", keep: list[str] | None = None) -> DataFrame:
    """(row, text, tree, n_encoded_chars) after the edits, an array of (start, end, text) on each row.

    An edit replaces the characters ``[start, end)`` of the text as it was.
    """
    shared = counted.sparkSession.sparkContext.broadcast(ranks)

    def compute(rows: pa.Array) -> list[pa.Array]:
        encoding = _encoding(shared.value, "ranks")
        edited = []
        for row in rows.to_pylist():
            edits = [(e["start"], e["end"], e["text"] or "") for e in row["edits"] or [] if e]
            edited.append(edit_text(row["text"] or "", CountTree(**row["tree"]), edits, encoding))
        texts, trees, encoded = zip(*edited) if edited else ([], [], [])
        return [pa.array(texts, pa.string()), _tree_array(list(trees)), pa.array(encoded, pa.int64())]

    work = F.struct(F.col(text_column).alias("text"), F.col(tree_column).alias("tree"), F.col(edits_column).alias("edits"))
    packed = pack(counted, keep, work=work)
    return map_column(packed, compute, f"text string, {TREE}, n_encoded_chars bigint", "work")
