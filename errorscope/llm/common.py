"""Helpers that the corpus operators share: text normalisation as Columns,
totals over groups that may hold a large part of all rows, and lineage cuts."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from errorscope.session import checkpoint_dir

#: The characters U+0009 to U+000D and the space.
ASCII_SPACE = " \t\n\x0b\x0c\r"

#: Rows of one key are spread over this many sub-keys before a shuffle.
SALTS = 64

#: Texts that a Python worker handles together have about this many bytes at most, but for a single longer text.
BYTES_AT_A_TIME = 8_000_000


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z and leaves every other letter as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def without_space(text: Column) -> Column:
    """Deletes every ASCII white-space character."""
    for c in ASCII_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def cut_lineage(df: DataFrame) -> DataFrame:
    """Writes the frame to the shared checkpoint folder once and reads it back
    from there, so that a lost executor costs a re-read."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def salt(by: str) -> Column:
    return F.pmod(F.xxhash64(F.col(by)), F.lit(SALTS)).cast("int")


def with_group_totals(rows: DataFrame, keys: list[str], spread_by: str, partials: list[Column],
                      totals: list[Column]) -> DataFrame:
    """Adds to each row totals over all rows with the same keys.

    A key may hold a third of all rows: its rows are spread by a hash of column
    `spread_by` over `SALTS` sub-keys, aggregated there (`partials`), then as at
    most `SALTS` rows a key (`totals`), and joined back by sub-key. Keys must
    not be null.
    """
    salted = rows.withColumn("_salt", salt(spread_by))
    parts = salted.groupBy(*keys, "_salt").agg(*partials)
    whole = parts.groupBy(*keys).agg(*totals, F.collect_list("_salt").alias("_salts"))
    back = whole.withColumn("_salt", F.explode("_salts")).drop("_salts")
    return salted.join(back, [*keys, "_salt"]).drop("_salt")


def look_up(rows: DataFrame, key: str, table: DataFrame, table_key: str, spread_by: str) -> DataFrame:
    """Adds the columns of `table`, whose keys are unique, to the rows with that key; null where there is none.

    Many rows may have one key: the table is first joined to the distinct keys
    and sub-keys, at most `SALTS` for each key, and then to the rows by both.
    """
    salted = rows.withColumn("_salt", salt(spread_by))
    spots = salted.select(F.col(key).alias("_key"), F.col("_salt").alias("_spot")).distinct()
    spots = spots.join(table, spots["_key"] == table[table_key]).drop(table_key)
    both = (salted[key] == spots["_key"]) & (salted["_salt"] == spots["_spot"])
    return salted.join(spots, both, "left").drop("_salt", "_spot", "_key")


def slices_by_size(batches: Iterator[pa.RecordBatch], column: str, size: int = BYTES_AT_A_TIME) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts in `column` have at most `size` bytes together, or a single row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start, before = 0, 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, end - start)
            start, before = end, int(ends[end - 1])
