"""Random-access storage for token ids, compressed with one Re-Pair grammar per shard.

A store is a directory with two Parquet tables. ``shards`` has one row per shard, with its document
index and its `Grammar` as binary columns. ``parts`` has one row per write partition, with its
global token offset. Texts are shuffled once, to range-partition them by ``doc_id``; token ids are
never shuffled.
"""

import itertools
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from signfold.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    string_bytes,
)
from signfold.llm.batches import Columns, map_slices
from signfold.llm.columns import sanitize_text
from signfold.llm.grammar import Grammar
from signfold.llm.pieces import TOKEN_ID, PieceTable, encode_pieces
from signfold.sources.filesystem import HadoopPath
from signfold.sources.sinks import staging_beside

DEFAULT_SHARD_TOKENS = 1 << 19

_GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence", "marks")
_SHARD_SCHEMA = (
    "start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "n_terminals int, " + ", ".join(f"`{name}` binary" for name in _GRAMMAR_ARRAYS)
)
_SHARD_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    # Rows are large, so flush row groups early to keep only a few shards in a reader's memory.
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}

# Covers every split rule in `_piece_starts`, with several kinds of whitespace and punctuation.
_PROBE = "It's one  Test,\n\nof\t42 cuts... \"here.\" (l'été, ß.)  \n the!!\nEnd.\n"
_PLAIN_PROBE = (
    "the quick brown fox jumps over a lazy dog s ll abcdefghijklmnopqrstuvwxyz"
)
_WORDS_PER_CALL = 64
_COMBINING_MARK_LEAD_BYTE = 0xCC


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = DEFAULT_SHARD_TOKENS,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the ids by ascending ``doc_id``.

    Null or empty text yields only ``end_id``, and special-token strings are treated as plain text.
    Null document ids sort first, ties are broken by a hash of the text, and duplicate rows are
    preserved. Other columns are ignored. Empty input produces an empty store.

    Args:
        path: Output directory, which must not exist. It appears only once the write is complete.
        tokenizer_path: Path to a local ``tokenizers`` JSON file.
        shard_tokens: Target tokens per shard. A shard ends with the document that reaches this
            count, so no document is split. Larger shards compress better but use more memory.
    """
    if end_id < 0 or shard_tokens < 1:
        raise ValueError(
            "the end id cannot be negative, and a shard holds at least one id"
        )
    spark = documents.sparkSession
    target = HadoopPath(spark, path)
    if target.exists():
        raise FileExistsError(target.path)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        documents.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    definition = Path(tokenizer_path).read_bytes()
    compress = partial(_compress_part, definition, end_id, shard_tokens)
    shards = map_slices(sorted_docs, compress, _SHARD_SCHEMA).withColumns(
        {
            "part": F.spark_partition_id(),
            "first_id": F.array_min("doc_ids"),
            "last_id": F.array_max("doc_ids"),
        }
    )
    with staging_beside(target) as staging_dir:
        shards.write.options(**_SHARD_FILE_OPTIONS).parquet(
            (staging_dir / "shards").path
        )
        written_shards = spark.read.parquet((staging_dir / "shards").literal)
        _partition_offsets(written_shards).write.parquet((staging_dir / "parts").path)
        staging_dir.move_to(target)


def read_tokens(
    spark: SparkSession,
    path: str,
    id_range: tuple[int, int] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read a store as ``(doc_id, start, n_tokens, ids)``; ``start`` is the global token offset.

    Args:
        id_range: Inclusive range of document ids to read. Shards outside it are skipped, and
            within a shard only the grammar rules needed for those documents are expanded.
        packed: Return ``ids`` as binary (little-endian 32-bit integers) instead of an array.
    """
    store = HadoopPath(spark, path)
    shards = spark.read.parquet((store / "shards").literal)
    if id_range is not None:
        min_id, max_id = id_range
        shards = shards.filter(
            (F.col("last_id") >= min_id) & (F.col("first_id") <= max_id)
        )
    shards_with_offsets = shards.join(
        spark.read.parquet((store / "parts").literal), "part", "left"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids "
    schema += "binary" if packed else "array<int>"
    return map_slices(
        shards_with_offsets, partial(_decompress_shards, id_range, packed), schema
    )


class LibraryEncoder:
    """Wraps a ``tokenizers`` tokenizer, encoding word by word when that gives the same output.

    Words are cached and the library is called only on cache misses, which is many times faster.

    Attributes:
        cuts_words: Whether splitting the probe text into words leaves its token ids unchanged.
        ignores_case: Whether lowercasing the probe text leaves its token ids unchanged.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [k for token, k in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self._cache = PieceTable(self._encode_new)
        self._for_plain_words = _model_only_tokenizer(tokenizer) or tokenizer

        probe = pa.array([_PROBE])
        expected = self._ids(_PROBE)
        actual = encode_pieces(probe, _piece_starts(probe), self._cache.packed_ids)
        self.cuts_words = actual.to_pylist() == [expected]
        self.ignores_case = self._ids(_PROBE.lower()) == expected

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self.ignores_case:
            texts = _lowercase_ascii(texts)
        starts = (
            _piece_starts(texts) if self.cuts_words else string_bytes(texts)[1][:-1]
        )
        return encode_pieces(texts, starts, self._cache.packed_ids)

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        """Encode uncached pieces.

        Call overhead is as high as the cost of encoding a word, so words are batched if the
        vocabulary has end-of-word markers.
        """
        texts = pieces.cast(pa.large_string())
        has_end_markers = self._ends_word.any()
        is_word, is_plain = (
            pc.match_substring_regex(texts, f"^ ?{char_class}+$").to_numpy(False)
            & has_end_markers
            for char_class in (r"\pL", "[a-z]")
        )
        groups = [
            np.flatnonzero(mask) for mask in (is_plain, is_word & ~is_plain, ~is_word)
        ]
        plain, words, non_words = (
            texts.take(group).to_numpy(False).tolist() for group in groups
        )
        packed = [
            self._encode_words(self._for_plain_words, plain),
            self._encode_words(self._tokenizer, words),
            _packed(*_encode_each(self._tokenizer, non_words)),
        ]
        return pa.concat_arrays(packed).take(np.argsort(np.concatenate(groups)))

    def _encode_words(self, tokenizer: Tokenizer, words: list[str]) -> pa.Array:
        batches = [
            words[k : k + _WORDS_PER_CALL]
            for k in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids, offsets = _encode_each(tokenizer, [" ".join(batch) for batch in batches])
        stops = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        ids_by_word = _packed(ids, stops)
        first_words = np.searchsorted(stops, offsets, "right") - 1
        packed = [
            (
                ids_by_word[first:last]
                if last - first == len(batch) and stops[first] == start
                else _packed(*_encode_each(self._tokenizer, batch))
            )
            for batch, start, first, last in zip(
                batches, offsets, first_words, first_words[1:]
            )
        ]
        return pa.concat_arrays([ids_by_word[:0], *packed])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> LibraryEncoder:
    return LibraryEncoder(definition)


def _model_only_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Return a model-only tokenizer if a probe shows preprocessing does not affect a-z words."""
    model_only = Tokenizer(tokenizer.model)
    model_only.pre_tokenizer = WhitespaceSplit()
    actual, expected = (
        _encode_each(tok, [_PLAIN_PROBE])[0] for tok in (model_only, tokenizer)
    )
    adds_words = any(
        not token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    return model_only if np.array_equal(actual, expected) and not adds_words else None


def _encode_each(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    offsets = np.cumsum([0, *map(len, ids)])
    return (
        np.fromiter(itertools.chain.from_iterable(ids), TOKEN_ID, offsets[-1]),
        offsets,
    )


def _packed(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(ids, offsets * TOKEN_ID.itemsize).cast(pa.large_binary())


def _lowercase_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, except before a combining mark, where composition could change."""
    data, offsets = string_bytes(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_upper[:-1] &= data[1:] < _COMBINING_MARK_LEAD_BYTE
    return binary_array(data | is_upper.view(np.uint8) << 5, offsets)


def _piece_starts(texts: pa.Array) -> np.ndarray:
    """Split before a single space, around a single newline, and at punctuation after ASCII words."""
    data, offsets = string_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True
    is_visible = data > ord(" ")
    # In UTF-8, all non-ASCII whitespace starts with one of these bytes and is at most 3 bytes long.
    space_candidates = np.flatnonzero(
        (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
    )
    for byte_offset in range(3):
        is_visible[np.minimum(space_candidates + byte_offset, len(data) - 1)] = False
    is_isolated = is_visible[:-2] & is_visible[2:]
    is_newline = is_isolated & (data[1:-1] == ord("\n"))
    is_start[1:-2] |= is_newline | (is_isolated & (data[1:-1] == ord(" ")))
    is_start[2:-1] |= is_newline

    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_start[1:-1] |= is_letter[:-1] & (data[1:] >= ord("!")) & (data[1:] <= ord("/"))
    return np.flatnonzero(is_start[:-1])


def _compress_part(
    definition: bytes, end_id: int, shard_tokens: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    encoder = _get_encoder(definition)
    encoded = (
        pa.table({"doc_id": rows["doc_id"], "ids": encoder.encode(rows["text"])})
        for rows in slices
    )
    start = 0
    for shard in _split_into_shards(encoded, shard_tokens):
        ids_by_doc = shard["ids"].combine_chunks()
        lengths = ids_by_doc.value_lengths().to_numpy()
        ids = np.insert(ids_by_doc.flatten().to_numpy(), np.cumsum(lengths), end_id)
        grammar = Grammar.compress(ids)
        arrays = [_to_byte_planes(getattr(grammar, name)) for name in _GRAMMAR_ARRAYS]
        doc_index = [shard["doc_id"].to_pylist(), (lengths + 1).tolist()]
        yield [
            [value]
            for value in (start, len(ids), *doc_index, grammar.n_terminals, *arrays)
        ]
        start += len(ids)


def _split_into_shards(
    encoded: Iterator[pa.Table], shard_tokens: int
) -> Iterator[pa.Table]:
    buffer = None
    for documents in encoded:
        buffer = documents if buffer is None else pa.concat_tables([buffer, documents])
        ends = np.cumsum(buffer["ids"].combine_chunks().value_lengths().to_numpy() + 1)
        while (n_docs := np.searchsorted(ends, shard_tokens) + 1) <= len(ends):
            yield buffer[:n_docs]
            buffer = buffer[n_docs:]
            ends = ends[n_docs:] - ends[n_docs - 1]
    if buffer is not None and len(buffer):
        yield buffer


def _decompress_shards(
    id_range: tuple[int, int] | None, packed: bool, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard in (row for rows in slices for row in rows.to_pylist()):
        doc_indices = [
            index
            for index, doc_id in enumerate(shard["doc_ids"])
            if id_range is None
            or (doc_id is not None and id_range[0] <= doc_id <= id_range[1])
        ]
        if not doc_indices:
            continue
        bounds = lengths_to_offsets(shard["doc_lengths"])[
            doc_indices[0] : doc_indices[-1] + 2
        ]
        arrays = {name: _from_byte_planes(shard[name]) for name in _GRAMMAR_ARRAYS}
        ids = Grammar(shard["n_terminals"], **arrays).extract(bounds[0], bounds[-1])
        offsets = bounds - bounds[0]
        yield [
            shard["doc_ids"][doc_indices[0] : doc_indices[-1] + 1],
            shard["part_start"] + shard["start_in_part"] + bounds[:-1],
            np.diff(bounds),
            (
                binary_array(ids.astype(TOKEN_ID), offsets * TOKEN_ID.itemsize)
                if packed
                else list_array(ids, offsets)
            ),
        ]


def _partition_offsets(shards: DataFrame) -> DataFrame:
    """Return ``(part, part_start)``. The window covers one row per partition, not per document."""
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    return sizes.select("part", start.alias("part_start"))


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Serialize 32-bit integers grouped by byte position (byte shuffle) to improve compression."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    interleaved = np.frombuffer(planes, np.uint8).reshape(4, -1).T.tobytes()
    return np.frombuffer(interleaved, "<u4").astype(np.int64)
