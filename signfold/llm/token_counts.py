"""Incremental token counting that applies edits without re-encoding whole documents.

Each document has a segment tree. Its leaves are short chunks of whole pre-tokens, and every node
stores the character and token counts of its subtree. An edit locates the affected leaves,
re-encodes only those, and updates the sums in their ancestors. No shuffle is required.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signfold.llm.batches import Columns, with_arrow_udf_columns
from signfold.llm.columns import sanitize_text
from signfold.llm.pretokens import SPLIT_PATTERN, parse_ranks

LEAF_CHARS = 256
EDITS = "array<struct<start: bigint, n_deleted: bigint, inserted: string>>"

_COUNTS_SCHEMA = (
    "n_tokens bigint, token_tree struct<chars: array<int>, tokens: array<int>>"
)

# Pre-token boundaries that depend only on the two adjacent characters: the start of whitespace,
# and punctuation that follows a letter or digit.
_WHITE_SPACE = r"[^\S\x1c-\x1f]"
_PUNCTUATION = re.escape(string.punctuation + "、。！，：；？")
_SAFE_SPLIT_PATTERN = re.compile(
    rf"(?<!{_WHITE_SPACE}){_WHITE_SPACE}|(?<=[^\W_])[{_PUNCTUATION}]"
)

TokenCounter = Callable[[str], int]
Leaf = tuple[int, int]


def count_tokens(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``n_tokens`` for the full ``text``, and the ``token_tree`` required by `apply_edits`.

    Null or empty text has zero tokens. Rows are independent, so duplicates get identical results.

    Args:
        ranks_path: Path to a local ``.tiktoken`` file, which is shipped with the job.
    """
    rank_file = Path(ranks_path).read_bytes()

    def build_trees(texts: pa.Array) -> Columns:
        counter = token_counter(rank_file)
        trees = [TokenTree.of(text, counter) for text in texts.to_pylist()]
        return [[tree.n_tokens for tree in trees], [vars(tree) for tree in trees]]

    return with_arrow_udf_columns(
        documents, build_trees, [sanitize_text()], _COUNTS_SCHEMA
    )


def apply_edits(
    documents: DataFrame, ranks_path: str, edits_col: str = "edits"
) -> DataFrame:
    """Edit ``text``, update ``n_tokens`` and ``token_tree``, and add ``reencoded_chars``.

    The result can be persisted and edited again. A row is fully re-encoded if its tree is null or
    does not match the length of its text.

    Args:
        documents: Output of `count_tokens` or of this function, using the same vocabulary.
        edits_col: Name of a column of type `EDITS`. Edits are applied sequentially. Each replaces
            ``n_deleted`` code points at the zero-based offset ``start`` with ``inserted``.
            Spans are clamped to the text. A null list, edit or start is a no-op, and a null in
            the other fields deletes or inserts nothing.
    """
    rank_file = Path(ranks_path).read_bytes()

    def edit_texts(*columns: pa.Array) -> Columns:
        counter = token_counter(rank_file)
        rows = zip(*[column.to_pylist() for column in columns])
        return list(zip(*[_edit_document(counter, *row) for row in rows]))

    inputs = [sanitize_text(), F.col("token_tree"), F.col(edits_col).cast(EDITS)]
    return with_arrow_udf_columns(
        documents,
        edit_texts,
        inputs,
        f"text string, {_COUNTS_SCHEMA}, reencoded_chars bigint",
    )


@dataclass
class TokenTree:
    """Segment tree of character and token counts. Node 1 is the root; k has children 2k, 2k + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, text: str, counter: TokenCounter) -> TokenTree:
        """Build a tree by encoding the full text."""
        tree = cls([], [])
        tree._rebuild(_build_leaves(text, LEAF_CHARS, counter))
        return tree

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the text."""
        return self.tokens[1]

    def edit(
        self, text: str, start: int, stop: int, inserted: str, counter: TokenCounter
    ) -> tuple[str, int]:
        """Replace ``text[start:stop]`` and return the new text and re-encoded character count."""
        # Include one character of context on each side so the region's ends stay safe split points.
        first, first_offset = self._find(max(start - 1, 0))
        last, last_offset = self._find(min(stop, len(text) - 1))
        region = (
            text[first_offset:start]
            + inserted
            + text[stop : last_offset + self.chars[last]]
        )

        # Leaves may grow to twice their target size before the tree is rebuilt with more leaves.
        n_slots = last - first + 1
        size = max(math.ceil(len(region) / n_slots), LEAF_CHARS)
        leaves = _build_leaves(
            region, size if size <= 2 * LEAF_CHARS else LEAF_CHARS, counter
        )
        if len(leaves) <= n_slots:
            self._overwrite(first, leaves + [(0, 0)] * (n_slots - len(leaves)))
        else:
            nodes = list(zip(self.chars, self.tokens))
            all_leaves = nodes[len(nodes) // 2 : first] + leaves + nodes[last + 1 :]
            self._rebuild([leaf for leaf in all_leaves if leaf[0]])
        return text[:start] + inserted + text[stop:], len(region)

    def _find(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``."""
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node] and self.chars[node + 1]:
                offset += self.chars[node]
                node += 1
        return node, offset

    def _rebuild(self, leaves: Sequence[Leaf]) -> None:
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        self.chars, self.tokens = [0] * 2 * capacity, [0] * 2 * capacity
        self._overwrite(capacity, leaves)

    def _overwrite(self, first: int, leaves: Sequence[Leaf]) -> None:
        for sums, values in zip((self.chars, self.tokens), zip(*leaves)):
            low, high = first, first + len(leaves) - 1
            sums[low : high + 1] = values
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


@lru_cache(maxsize=1)
def token_counter(rank_file: bytes) -> TokenCounter:
    """Return a function that counts tokens using the vocabulary of a ``.tiktoken`` file."""
    encoding = tiktoken.Encoding(
        "counts",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=parse_ranks(rank_file),
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text))


def _build_leaves(text: str, leaf_size: int, counter: TokenCounter) -> list[Leaf]:
    """Split at the next safe boundary after every ``leaf_size`` characters and count each chunk."""
    leaves, start = [], 0
    while start < len(text):
        boundary = _SAFE_SPLIT_PATTERN.search(text, start + leaf_size)
        stop = boundary.start() if boundary else len(text)
        leaves.append((stop - start, counter(text[start:stop])))
        start = stop
    return leaves


def _edit_document(
    counter: TokenCounter,
    text: str,
    stored_tree: dict | None,
    edits: list[dict | None] | None,
) -> tuple[str, int, dict, int]:
    if stored_tree and stored_tree["chars"][1] == len(text):
        tree, n_encoded = TokenTree(**stored_tree), 0
    else:
        tree = TokenTree.of(text, counter)
        n_encoded = len(text)
    for edit in edits or ():
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), len(text))
            stop = min(max(edit["start"] + (edit["n_deleted"] or 0), start), len(text))
            text, n_chars = tree.edit(
                text, start, stop, edit["inserted"] or "", counter
            )
            n_encoded += n_chars
    return text, tree.n_tokens, vars(tree), n_encoded
