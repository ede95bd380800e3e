"""SHA-256 digests of records, and of long lists of ids."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ids that are joined to one text before they are hashed in order.
BLOCK = 1024


def record_digest(*values: Column) -> Column:
    """Lowercase hex digest of several values, which can't run into each other.

    Each is written as its number of UTF-8 bytes, a colon and the value as text; null as a dash.
    """
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def id_list_digests(rows: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """(keys, digest): the digest of the distinct ids of each key, ascending and joined by commas.

    ``keys`` are numbers without nulls. Ids are joined in blocks first, and one
    task hashes the blocks of a key as they stream by, so a key may have any number.
    """
    block = F.floor(F.col(id_col) / BLOCK).alias("block")
    ids = F.array_join(F.sort_array(F.collect_set(id_col)).cast("array<string>"), ",")
    blocks = rows.groupBy(*keys, block).agg(ids.alias("ids"))
    schema = ", ".join([f"{k} long" for k in keys] + ["digest string"])
    return blocks.repartition(*keys).sortWithinPartitions(*keys, "block").select(*keys, "ids").mapInArrow(_hashed, schema)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest, names = None, None, []
    for batch in batches:
        names, found = [*batch.schema.names[:-1], "digest"], []
        for *own, ids in zip(*[c.to_pylist() for c in batch.columns]):
            if own == key:
                digest.update(b"," + ids.encode())
                continue
            if key is not None:
                found.append([*key, digest.hexdigest()])
            key, digest = own, sha256(ids.encode())
        if found:
            yield _rows(found, names)
    if key is not None:
        yield _rows([[*key, digest.hexdigest()]], names)


def _rows(found: list[list], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)
