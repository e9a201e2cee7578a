"""Column expressions and join hints shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key(documents: DataFrame) -> Column:
    """Return a hashed join key that identifies a row even if ``doc_id`` is null or not unique."""
    return F.xxhash64(documents["doc_id"], documents["text"])


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join of full documents with a narrow table that grows with the corpus.

    The hash table is built per partition, which avoids broadcasting the table or sorting the texts.
    """
    return df.hint("shuffle_hash")


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for k in range(len(existing) + 1) if (name := f"_work{k}") not in existing
    )
