"""Column expressions and row helpers that the corpus operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id written as text; a null id counts as ''."""
    key = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str)
                     else doc_id.cast("string"), F.lit(""))
    return F.crc32(key.cast("binary")) % folds


def id_text(docs: DataFrame) -> DataFrame:
    """Only the id and the text; other columns, whatever their names, are left behind."""
    return docs.select("doc_id", "text")


def utf8(texts: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null becomes empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
