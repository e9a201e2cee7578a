"""Text corpus preprocessing for language model training.

| Module | Purpose |
| --- | --- |
| `quality` | Scores documents with an attention model over their passages |
| `language_id` | Detects each document's language with character-level language models |
| `exact_dedup` | Removes exact duplicates from a stream of documents |
| `jaccard_join` | Finds and clusters near-duplicates |
| `fingerprints` | Fingerprints documents as multisets of paragraphs |
| `mixing` | Resamples a corpus to target domain weights |
| `bpe` | Encodes and decodes text with a byte-level vocabulary |
| `token_counts` | Incrementally updates token counts as documents are edited |
| `token_store` | Stores compressed token ids with random access |
| `chat` | Formats conversations and builds their loss masks |

The operators take DataFrames with a ``text`` column and, where a row identifier is needed, an
integer ``doc_id``. Operators that add columns overwrite any of the same name and preserve the rest.
`queries` runs them on a directory of tables. Nothing else in the library depends on this package.
"""
