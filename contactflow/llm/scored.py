"""Adding scores to documents, with or without the documents themselves."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contactflow.llm.sampling import is_held_out


#: Rows scored at once, so that what a task holds does not grow with Spark's batches.
BATCH_ROWS = 1000


def _small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(begin, BATCH_ROWS)


def document_texts(batch: pa.RecordBatch) -> pa.Array:
    """The texts of a batch that ``score_documents`` hands out."""
    if "text" in batch.schema.names:
        return batch["text"]
    return pc.struct_field(batch["document"], "text")


def scored_batch(batch: pa.RecordBatch, scores: dict[str, pa.Array]) -> pa.RecordBatch:
    """``scores`` beside the columns of ``batch`` that are handed on."""
    kept = {name: batch[name] for name in ("doc_id", "held_out", "document") if name in batch.schema.names}
    return pa.record_batch({**kept, **scores})


def score_documents(
    docs: DataFrame,
    score: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    columns: str,
    keep_documents: bool,
) -> DataFrame:
    """``doc_id``, ``held_out`` and what ``score`` adds to each document.

    With ``keep_documents``, whole rows travel along as the struct ``document``, so
    filtering by score needs no join, and their column names cannot clash with scores.
    """
    own = F.struct("*").alias("document") if keep_documents else F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), is_held_out().alias("held_out"), own)
    kept = [field for field in rows.schema.fields if field.name != "text"]
    return rows.mapInArrow(lambda batches: score(_small_batches(batches)), StructType([*kept, *StructType.fromDDL(columns).fields]))
