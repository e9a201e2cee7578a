"""Small test corpora. All text is synthetic."""

import random

from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import LARGEST_ID, SMALLEST_ID, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "north": ["sk", "ul", "brø", "nn", "gaa", "rd", "hy", "k"],
    "south": ["la", "mi", "to", "ré", "na", "vi", "o", "pe"],
    "east": ["жа", "ли", "ко", "ст", "ру", "не", "да", "ч"],
}

# Names that collide with the operators' output or internal columns, or that require quoting.
CLASHING_COLUMNS = (
    "score predicted attention lang_pred rejected ids n_tokens decoded fingerprint token_tree "
    "digest place content kept row_key set_key tokens path size part start copies rate domain "
    "word feature label document span pieces in0 _work0 _lane _metadata a.b"
).split()

EDGE_CASE_TEXT = st.lists(
    st.sampled_from(
        [*" \n\t\r\x0b\x1c\x85\xa0 　\0'.,!-_1½٣aSéΣ中。😀́՘"]
        + ["  ", "'s", "'ll", "'re", "'d", "ve", " the", "word", "<|endoftext|>"]
        + [
            "J\u030c",
            "I\u0307",
            "\u0130",
            "\u0958",
            "\u1100",
            "\u1161",
            "=",
            "\u0338",
            "</w>",
        ]
    ),
    max_size=30,
).map("".join)


def generate_text(seed, n_words, language="south"):
    """Generate text from random syllables, with a few sentences per line."""
    rng = random.Random(f"{seed} {language}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        for _ in range(n_words)
    ]
    return "".join(words).strip()


def edge_case_documents():
    """Return rows with null, empty or very long text; extreme, null or shared ids; and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "12 + 3 = 15"),
        (5, "It's  naïve\r\n中文。😀 <|endoftext|>\0 'LL"),
        (6, generate_text(6, 60)),
        (6, generate_text(6, 60)),
        (7, generate_text(7, 40)),
        (7, generate_text(8, 40)),
        (None, generate_text(9, 30)),
        (None, None),
        (SMALLEST_ID, "ab" * 20_000),
        (LARGEST_ID, generate_text(10, 50_000)),
    ]


def make_documents_df(spark, values):
    return make_df(spark, values, DOCUMENT_SCHEMA)


def with_clashes(rows):
    return rows.withColumns({name: F.lit("other") for name in CLASHING_COLUMNS})
