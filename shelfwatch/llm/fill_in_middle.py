"""Fill-in-middle training text: the middle of a document is moved behind its end.

Texts are cut into pieces, each keyed by its document and its place in the output. One shuffle with a
sort inside each partition brings the pieces into order, so outputs are read as a stream and no long text
has to be in memory whole. A second sort in the same partitions puts the pieces back, which proves that the
text can be rebuilt.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwatch.llm.columns import read_table

# Marks before the prefix, the middle and the suffix.
MARKS = ("<P>", "<M>", "<S>")
# Parts in the order of the output: prefix 0, middle 1, suffix 2.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_CHARS_AT_ONCE = 1 << 22


def division(doc_id: str, text: str) -> tuple[str, int, int]:
    """The form of a document's output, and where its prefix and its middle end, drawn from its id."""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, form, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    first, last = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or form % 100 >= 90 or any(mark in text for mark in MARKS):
        return "plain", 0, 0
    return "spm" if order % 100 < 20 else "psm", first, last


def pieces(text: str, form: str, first: int, last: int, size: int) -> Iterator[str]:
    """The output of one document in pieces of at most `size` characters, besides a mark before each part."""
    bounds = (0, first, last, len(text))
    for part in ORDERS.get(form, (None,)):
        start, end = (0, len(text)) if part is None else bounds[part:part + 2]
        mark = "" if part is None else MARKS[part]
        for at in range(start, max(end, start + 1), size):
            yield mark + text[at:min(at + size, end)]
            mark = ""


def restored(output: str, form: str) -> str:
    """The text that an output was made of."""
    if form == "plain":
        return output
    parts = re.split("|".join(MARKS), output)[1:]
    return "".join(part for _, part in sorted(zip(ORDERS[form], parts, strict=True)))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of at most some thousand rows or million characters."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 200 + sum(len(x) for x in row if isinstance(x, str))
        if chars >= _CHARS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)


def _arrow(**columns: pa.DataType) -> pa.Schema:
    return pa.schema([pa.field(name, kind) for name, kind in columns.items()])


_LONG, _TEXT = pa.int64(), pa.string()
_HEADS = {"n": _LONG, "form": _TEXT, "prefix_chars": _LONG, "middle_chars": _LONG}


def output_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 16_384) -> DataFrame:
    """The outputs of all documents in pieces: (k1, k2, place, doc_id, n, form, prefix_chars, middle_chars, piece).

    Pieces of one document lie in one partition, in the order of `place`; joined, they are its output.
    (k1, k2) is a 128-bit hash of id and text, so repeated rows give repeated pieces, next to each other.
    """
    schema = _arrow(k1=_LONG, k2=_LONG, place=pa.int32(), doc_id=_TEXT, **_HEADS, piece=_TEXT)

    def cut(batches):
        def made():
            for k1, k2, own_id, value in _rows(batches):
                value = value or ""
                form, first, last = division(own_id or "", value)
                head = (len(value), form, *((None, None) if form == "plain" else (first, last - first)))
                for place, piece in enumerate(pieces(value, form, first, last, size)):
                    yield k1, k2, place, own_id, *head, piece
        return _batches(made(), schema)

    own_id = F.col(doc_id).cast("string")
    keyed = docs.select(F.xxhash64(own_id, text).alias("k1"), F.xxhash64(F.lit(7), text, own_id).alias("k2"),
                        own_id.alias("doc_id"), F.col(text).cast("string").alias("text"))
    return keyed.mapInArrow(cut, from_arrow_schema(schema)) \
        .repartition("k1", "k2").sortWithinPartitions("k1", "k2", "place")


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 16_384,
                   keep_output: bool = True) -> DataFrame:
    """Return (doc_id, n, form, prefix_chars, middle_chars, output, output_sha256, restored_sha256) for each row.

    A text of n characters is cut at two places drawn from its id. Form psm puts the suffix before the
    middle, spm puts it first, and plain leaves the text as it is: a tenth of all texts, those without
    characters, and those that hold a mark. Null texts count as empty, null ids draw like an empty id.
    Repeated rows each get a row. restored_sha256 is the digest of the text rebuilt from the output.
    Without `keep_output` there is no column `output`, and no text is ever held whole behind the first task.
    """
    results = _HEADS | ({"output": _TEXT} if keep_output else {}) | {"output_sha256": _TEXT}
    schema = _arrow(k1=_LONG, k2=_LONG, part=pa.int32(), place=pa.int32(), piece=_TEXT, copies=_LONG, doc_id=_TEXT,
                    **results)
    final = _arrow(doc_id=_TEXT, **results, restored_sha256=_TEXT)

    def read(batches):
        """Digest each output; give every piece the part of the text that its last mark names."""
        def made():
            for keys, own in groupby(_rows(batches), itemgetter(0, 1)):
                digest, part, whole = hashlib.sha256(), 0, []
                for place, same in groupby(own, itemgetter(2)):
                    *_, own_id, n, form, prefix, middle, piece = next(same)
                    copies = 1 + sum(1 for _ in same)
                    digest.update(piece.encode())
                    if keep_output:
                        whole.append(piece)
                    if form != "plain" and piece[:3] in MARKS:
                        part, piece = MARKS.index(piece[:3]), piece[3:]
                    yield *keys, part, place, piece, *[None] * (len(schema) - 5)
                # The last row of a document stands behind its pieces and holds the results.
                yield (*keys, len(MARKS), 0, None, copies, own_id, n, form, prefix, middle,
                       *["".join(whole)] * keep_output, digest.hexdigest())
        return _batches(made(), schema)

    def restore(batches):
        def made():
            for _, own in groupby(_rows(batches), itemgetter(0, 1)):
                digest = hashlib.sha256()
                for _, _, part, _, piece, copies, *found in own:
                    if part < len(MARKS):
                        digest.update(piece.encode())
                    else:
                        yield from [(*found, digest.hexdigest())] * copies
        return _batches(made(), final)

    made = output_pieces(docs, doc_id, text, size) \
        .mapInArrow(read, from_arrow_schema(schema)).sortWithinPartitions("k1", "k2", "part", "place") \
        .mapInArrow(restore, from_arrow_schema(final))
    return made.withColumn("doc_id", F.col("doc_id").cast(docs.schema[doc_id].dataType))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of the fill-in-middle output of every document."""
    return fill_in_middle(read_table(spark, data_dir, "documents"), keep_output=False)
