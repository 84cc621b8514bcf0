"""Text access shared by the document operators.

Documents reach Python as UTF-8 bytes: `bytes.split()` cuts at exactly the six
ASCII white-space characters and `bytes.lower()` changes A-Z alone, so every
operator cuts words the same way, whatever the language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Entries a worker keeps in one word cache before it starts afresh.
CACHE_ENTRIES = 500_000
#: Bytes of text that one step of a vectorised operator takes at a time.
STEP_BYTES = 2 << 20

#: ASCII characters other than digits and letters become spaces.
_TO_SPACE = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; null reads as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(bytearray()))


def crc_bucket(column: str, buckets: int) -> Column:
    """crc32 of a value's text, modulo `buckets`: a stable split into folds."""
    return F.crc32(F.col(column).cast("string")) % buckets


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.lower().translate(_TO_SPACE).split()


class Cache(dict):
    """A memo of `function` that starts afresh when it is full."""

    def __init__(self, function: Callable, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.function, self.entries = function, entries

    def __missing__(self, key):
        if len(self) >= self.entries:
            self.clear()
        value = self[key] = self.function(key)
        return value


def word_hashes() -> Cache:
    """Memoised 64-bit hashes of words."""
    return Cache(xxhash.xxh64_intdigest)


def steps(batches: Iterator[pa.RecordBatch], column: str = "text",
          size: int = STEP_BYTES) -> Iterator[dict[str, list]]:
    """Rows of Arrow batches as lists by column, about `size` bytes of `column` at a time."""
    for batch in batches:
        lengths = batch.column(column).cast(pa.large_binary())
        ends = memoryview(lengths.buffers()[1]).cast("q")[lengths.offset:lengths.offset + len(lengths) + 1]
        first = 0
        for i in range(1, len(batch) + 1):
            if i == len(batch) or ends[i + 1] - ends[first] > size:
                yield batch.slice(first, i - first).to_pydict()
                first = i


def map_texts(df: DataFrame, function: Callable, schema: str, step: int = STEP_BYTES) -> DataFrame:
    """`function(rows) -> columns` over a frame with a binary column `text`.

    `rows` and the result are lists by column name; the result has the columns
    of `schema`, in any number of rows. A call gets about `step` bytes of text.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for rows in steps(batches, size=step):
            yield pa.RecordBatch.from_pydict(function(rows), schema=arrow)

    return df.mapInArrow(run, schema)
