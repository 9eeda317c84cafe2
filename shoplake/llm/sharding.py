"""K-d tree sharding: documents with similar metadata share a shard, and shards weigh the same.

The table is split again and again at the weighted median of the metadata dimension in which
the part at hand is widest, until every leaf has its share of bytes. All parts of a level are
split at once: a few aggregations over a narrow table find every median, and only one cut per
part reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import new_run_dir

# A row's place in a dimension: POSITION_BITS of metadata, then hash bits that order rows with
# equal metadata. Medians are found digit by digit.
POSITION_BITS, TIE_BITS, DIGIT_BITS = 16, 23, 13
KEY_BITS = POSITION_BITS + TIE_BITS
# Rows numbered by one task, on average.
SLOT_GROUP_ROWS = 2_000


@dataclass
class Level:
    """One cut for each part of a level; a part with one leaf left keeps all its rows."""
    dimension: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)


def text_bytes(text: str) -> Column:
    """UTF-8 bytes of a text column plus one; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _positions(docs: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension as an integer of POSITION_BITS: numbers in proportion to their range,
    anything else by hash. Nulls, infinite numbers and NaN come first."""
    top = (1 << POSITION_BITS) - 1
    numeric = [d for d in dimensions if isinstance(docs.schema[d].dataType, T.NumericType)]
    number = {d: F.when(F.abs(value := F.col(d).cast("double")) < float("inf"), value) for d in numeric}
    ends = docs.select(*[f(number[d]).alias(f"{n}{i}") for i, d in enumerate(numeric)
                         for n, f in (("low", F.min), ("high", F.max))]).first() if numeric else None
    found = []
    for d in dimensions:
        if d in numeric:
            low, high = ends[f"low{numeric.index(d)}"], ends[f"high{numeric.index(d)}"]
            share = (number[d] - F.lit(low)) / F.lit(max((high or 0) - (low or 0), 1e-9))
            found.append(F.coalesce((share * top).cast("long"), F.lit(0)))
        else:
            found.append(F.when(F.col(d).isNull(), 0).otherwise(F.pmod(F.xxhash64(d), F.lit(top)) + 1).cast("long"))
    return found


def _descend(rows: DataFrame, level: Level) -> DataFrame:
    """Move every row from its part to the lower or upper half."""
    place = F.col("_keys")[F.lit(level.dimension)[F.col("_part")]]
    return rows.withColumn("_part", 2 * F.col("_part") + (place > F.lit(level.cut)[F.col("_part")]).cast("int"))


def _cuts(rows: DataFrame, dimensions: int, leaves: list[int]) -> Level:
    """Weighted medians of all parts of a level; ``leaves`` has each part's number of leaves."""
    extents = [f(F.shiftright(F.col("_keys")[d], TIE_BITS)).alias(f"{n}{d}") for d in range(dimensions)
               for n, f in (("low", F.min), ("high", F.max))]
    level = Level([0] * len(leaves), [(1 << KEY_BITS) - 1] * len(leaves))
    wanted = [0.0] * len(leaves)
    for part in rows.groupBy("_part").agg(F.sum("_size").alias("size"), *extents).collect():
        if leaves[part._part] > 1:
            level.dimension[part._part] = max(range(dimensions), key=lambda d: (part[f"high{d}"] - part[f"low{d}"], -d))
            wanted[part._part] = part["size"] * (leaves[part._part] // 2) / leaves[part._part]
    prefix, below = [0] * len(leaves), [0.0] * len(leaves)
    part = F.col("_part")
    split = rows.where(F.lit([n > 1 for n in leaves])[part]).withColumn("_key", F.col("_keys")[F.lit(level.dimension)[part]])
    for shift in range(KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        digit = F.shiftright("_key", shift)
        sums = (split.where(F.shiftright("_key", shift + DIGIT_BITS) == F.lit(prefix)[part])
                .groupBy("_part", digit.alias("digit")).agg(F.sum("_size").alias("size"))
                .withColumn("up_to", F.sum("size").over(Window.partitionBy("_part").orderBy("digit")) + F.lit(below)[part]))
        for at in (sums.where(F.col("up_to") >= F.lit(wanted)[part]).groupBy("_part")
                   .agg(F.min(F.struct("digit", "size", "up_to")).alias("at")).collect()):
            prefix[at._part], below[at._part] = at["at"].digit, float(at["at"].up_to - at["at"]["size"])
            if shift == 0:
                # The rows at the median go to the side that they bring nearer to its share.
                before, after = wanted[at._part] - below[at._part], at["at"].up_to - wanted[at._part]
                level.cut[at._part] = at["at"].digit - (before < after)
    return level


def kd_shards(docs: DataFrame, dimensions: list[str], target_bytes: int | None = None, shards: int | None = None,
              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with two more columns: ``shard`` from 0, and ``slot``, a gapless number
    from 0 within the shard.

    Give either the number of shards or the bytes a shard should have. Sizes differ by about a
    document per level of the tree. Null metadata sorts first, null texts weigh one byte, and
    rows equal in id and text share a shard. An empty table stays empty. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    tie = F.shiftright(F.xxhash64(id_column, text_column), 64 - TIE_BITS) + (1 << (TIE_BITS - 1))
    keys = F.array(*[F.shiftleft(p, TIE_BITS) + tie for p in _positions(docs, dimensions)])
    # The documents' own columns stay together, so that their names cannot clash with new ones.
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    placed = docs.select(F.struct(*kept).alias("_row"), keys.alias("_keys"), text_bytes(text_column).alias("_size"),
                         F.lit(0).alias("_part"), F.xxhash64(id_column, text_column).alias("_tie"))
    path = new_run_dir(docs.sparkSession, "shard-keys")
    placed.select("_keys", "_size", "_part", "_tie").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    total = rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum("_size"), F.lit(0)).alias("size")).first()
    leaves = [shards or max(1, round(total["size"] / target_bytes))]
    count = leaves[0]
    while max(leaves) > 1:
        level = _cuts(rows, len(dimensions), leaves)
        rows, placed = _descend(rows, level), _descend(placed, level)
        leaves = [n for part in leaves for n in ((part // 2, part - part // 2) if part > 1 else (part, 0))]
    number, numbers = 0, []
    for part in leaves:
        numbers.append(number)
        number += part
    shard = F.lit(numbers)[F.col("_part")]

    # Slots: tasks number groups of bounded size, which start where the groups before them end.
    groups = total["rows"] // (count * SLOT_GROUP_ROWS) + 1
    group = F.pmod("_tie", F.lit(groups)).cast("int")
    by_group = Window.partitionBy("shard").orderBy("_group")
    starts = (rows.groupBy(shard.alias("shard"), group.alias("_group")).agg(F.count("*").alias("_rows"))
              .withColumn("_start", F.sum("_rows").over(by_group) - F.col("_rows")).drop("_rows"))
    numbered = placed.withColumns({"shard": shard, "_group": group}).withColumn(
        "_slot", F.row_number().over(Window.partitionBy("shard", "_group").orderBy("_tie")))
    return (numbered.join(starts, ["shard", "_group"]).withColumn("slot", F.col("_start") + F.col("_slot") - 1)
            .select("_row.*", "shard", "slot"))
