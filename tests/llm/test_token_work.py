"""The token store avoids re-encoding cached pieces and recounting rare pairs."""

from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from signfold.llm import grammar, pieces
from signfold.llm.tables import WORD_BPE_TOKENIZER, vocabulary_path
from signfold.llm.token_store import LibraryEncoder
from tests.llm.corpus import generate_text


def test_rare_pairs_are_counted_once():
    ids = np.concatenate([np.arange(100, 1100), np.tile(np.arange(16), 8)])
    with mock.patch.object(
        grammar, "_rank_pairs", wraps=grammar._rank_pairs
    ) as rank_pairs_spy:
        compressed = grammar.Grammar.compress(ids)

    first_count, *later_counts = [
        len(call.args[1]) for call in rank_pairs_spy.call_args_list
    ]
    assert first_count == len(ids) - 1 and max(later_counts) <= 128
    assert compressed.extract(0, len(ids)).tolist() == ids.tolist()


def test_piece_cache_eviction_does_not_change_token_ids():
    path = vocabulary_path(WORD_BPE_TOKENIZER)
    encoder = LibraryEncoder(Path(path).read_bytes())
    tokenizer = Tokenizer.from_file(path)
    with mock.patch.object(pieces, "MAX_CACHED_PIECES", 40):
        for seed in range(5):
            texts = [
                generate_text(seed, 300),
                f"Été ß 4{seed} it's {'x' * 50} 日本語.",
                "",
            ]
            expected = [
                tokenizer.encode(text, add_special_tokens=False).ids for text in texts
            ]
            assert encoder.encode(pa.array(texts)).to_pylist() == expected
