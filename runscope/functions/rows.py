"""Row-level building blocks: exact-repeat removal and global numbering of a sorted result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINGERPRINT = "_row_fp"


def hashable_columns(df: DataFrame) -> list[Column]:
    """Every column in a form Spark can hash: maps become their entries in key order."""
    from pyspark.sql.types import MapType
    return [F.array_sort(F.map_entries(F.col(f.name))) if isinstance(f.dataType, MapType) else F.col(f.name)
            for f in df.schema.fields]


def null_flags(df: DataFrame) -> list[Column]:
    """Which columns, array elements and map values are NULL: Spark's hashes pass over NULLs."""
    from pyspark.sql.types import ArrayType, MapType
    flags = [F.col(f.name).isNull() for f in df.schema.fields]
    flags += [F.transform(f.name, lambda x: x.isNull()) for f in df.schema.fields if isinstance(f.dataType, ArrayType)]
    return flags + [F.transform(F.array_sort(F.map_entries(f.name)), lambda e: e["value"].isNull())
                    for f in df.schema.fields if isinstance(f.dataType, MapType)]


def row_fingerprint(df: DataFrame) -> Column:
    """A 96-bit fingerprint of every column of a row.

    Exact repeats share it; distinct rows collide with probability about 2^-96. It lets
    a job drop exact repeats while shuffling only the columns it needs instead of every
    long JSON payload.
    """
    cols = hashable_columns(df) + null_flags(df)
    return F.struct(F.xxhash64(*cols).alias("h64"), F.hash(*cols).alias("h32"))


def distinct_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """Exact repeated rows counted once, keeping only the ``keep`` columns."""
    return (df.select(*keep, row_fingerprint(df).alias(FINGERPRINT))
            .dropDuplicates([*keep, FINGERPRINT])
            .drop(FINGERPRINT))


def sort_key(col: str, descending: bool = False) -> Column:
    """Sort key with NULLs last in either direction."""
    return F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()


def number_rows(df: DataFrame, order: list[Column], position: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 1..n in a total ``order`` without a single-task window.

    The rows are range-partitioned on the order and sorted inside each partition, so a
    row's place is its partition's offset plus its index inside the partition. The
    offsets come from a per-partition count: one row per partition, a proven small size
    that is broadcast. ``order`` must be total (end it with a unique key).

    Range bounds are sampled from the data, so the sorted partitions are checkpointed once
    (to the session's checkpoint folder) and both the counts and the numbering read them.
    """
    from runscope.session import work_root
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mid = F.monotonically_increasing_id()
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", mid)
              .withColumn("_pid", F.shiftright("_mid", 33))
              .withColumn("_local", F.col("_mid") - F.shiftleft("_pid", 33) + 1)
              .checkpoint())
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_pid")
    return (out.withColumn(position, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_offset", "_mid"))


def number_small(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Number an already bounded result (a top-k or one page) in ``order``."""
    return df.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("long"))


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner", salts: int = 32) -> DataFrame:
    """Join a large table to a per-group table on ``keys`` with hot groups split ``salts`` ways.

    Rows of ``big`` get a salt from a hash of the row; ``small`` (one row per group or so)
    is repeated once per salt. A group holding a large share of ``big`` is then joined by
    ``salts`` tasks instead of one, whatever the join strategy.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*hashable_columns(big)), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")


def in_chunks(df: DataFrame, order: list[Column], reach: int, chunk: str = "chunk", size: int = 100_000) -> DataFrame:
    """The rows of ``df`` in a total ``order``, cut into chunks, for windows that see up to ``reach`` rows around.

    Each chunk also holds the ``reach`` rows before and after its own; ``own`` tells them apart. A window
    partitioned by ``chunk`` then sorts a bounded number of rows, however many belong to one key.
    """
    place = number_rows(df, order, "_place").withColumn("_chunk", F.floor((F.col("_place") - 1) / size))
    chunks = F.array_distinct(F.transform(F.array(F.lit(-reach), F.lit(0), F.lit(reach)),
                                          lambda d: F.floor((F.col("_place") - 1 + d) / size)))
    return (place.withColumn(chunk, F.explode(chunks)).withColumn("own", F.col(chunk) == F.col("_chunk"))
            .drop("_place", "_chunk"))
