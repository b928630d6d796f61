"""Exact row numbers and equal-count tiles over a whole table, without a
single-partition window.

``row_number() OVER (ORDER BY ...)`` and ``ntile(k) OVER (ORDER BY ...)``
without ``PARTITION BY`` move every row into one Spark task.  Here the same
numbers come from ranges, by one plan at every size:

1. Range-partition the rows on the whole ordering tuple (Spark samples the
   tuple and fixes the bounds; adaptive execution joins small ranges), sort
   each range, and tag every row with its range and its position inside it.
   Ranging on the full tuple keeps ranges balanced even when the leading column
   has very few distinct values.
2. Write that tagged table once under the checkpoint folder.  Counting and
   numbering both read these files, so they agree even if a task is re-run.
3. Count the rows of each range.  A running sum over those counts gives each
   range's offset, and a row's number is the offset plus its position.

Tiles need even less: only the ordering columns are ranged, in one pass for all
the scores of a table, the rows that open each tile are looked up by their
number, and all rows of the table are labelled by comparing them with those few
tuples, where they are.

Numbering *within groups* (for example each customer's orders) works the same
way with the group columns leading the tuple: a hot group, even one holding a
third of the table, is cut across several ranges, and the rows it has in
earlier ranges are carried into the next one.  Only the first group of a range
can continue from an earlier range, so the carry table has at most one row per
range.

The ordering tuple should be unique (end it with a key): equal tuples are
numbered arbitrarily and share a tile.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.session import materialize

#: Rows that are counted together when the rows that open tiles are looked up.
BLOCK_ROWS = 10_000

_RANGE = "_range_id"
_POS = "_range_pos"
_ORDER = "_order_id"
_BLOCK = "_block_id"
_CARRY = "_carry"
_CARRY_KEY = "_carry_key_"


def _sort_cols(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def _carries(summary: list) -> list[tuple]:
    """Rows to add to each range's first group, from the per-range summary
    ``(range, first group, last group, rows of last group, rows in range)``
    sorted by range."""
    out = []
    for i, (rid, first_g, _last_g, _last_n, _total) in enumerate(summary):
        carry = 0
        for j in range(i - 1, -1, -1):
            _, pf, pl, pln, ptotal = summary[j]
            if pl != first_g:
                break
            if pf == first_g:
                carry += ptotal
                continue
            carry += pln
            break
        if carry:
            out.append((rid, *first_g, carry))
    return out


def _ranged(df: DataFrame, full: Sequence[str], ranges: int | None) -> DataFrame:
    """``df`` split into sorted ranges of the tuple ``full``, each row tagged
    with its range and its 1-based position inside it, written once."""
    cols = _sort_cols(full)
    laid_out = df.repartitionByRange(ranges, *cols) if ranges else df.repartitionByRange(*cols)
    pid = F.spark_partition_id()
    tagged = laid_out.sortWithinPartitions(*cols).select(
        "*", pid.alias(_RANGE), (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33) + 1).alias(_POS))
    return materialize(tagged, "ranges")


def add_row_number(df: DataFrame, order_cols: Sequence[str], out_col: str,
                   group_cols: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """``row_number() OVER ([PARTITION BY group] ORDER BY order)``, ascending
    with nulls first, computed without a single-partition window or a
    hot-group task.  ``ranges`` fixes the number of ranges, which otherwise
    follows the session's shuffle partitions and the size of the data."""
    group_cols, order_cols = list(group_cols), list(order_cols)
    spark = df.sparkSession
    ranged = _ranged(df, group_cols + order_cols, ranges)
    types = {f.name: f.dataType for f in df.schema.fields}
    if group_cols:
        g = F.struct(*[F.col(c) for c in group_cols])
        per_group = ranged.groupBy(_RANGE, *group_cols).agg(F.count(F.lit(1)).alias("cnt"))
        rows = (per_group.withColumn("g", g).groupBy(_RANGE)
                .agg(F.min("g").alias("first_g"), F.max("g").alias("last_g"),
                     F.max_by("cnt", "g").alias("last_n"), F.sum("cnt").alias("total"))
                .orderBy(_RANGE).collect())
        summary = [(r[_RANGE], tuple(r["first_g"]), tuple(r["last_g"]), r["last_n"], r["total"]) for r in rows]
        start = F.min(_POS).over(Window.partitionBy(_RANGE, *group_cols))
        local = F.col(_POS) - start + 1
    else:
        rows = ranged.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("total")).orderBy(_RANGE).collect()
        summary = [(r[_RANGE], (), (), r["total"], r["total"]) for r in rows]
        local = F.col(_POS)
    carry_schema = T.StructType(
        [T.StructField(_RANGE, T.IntegerType())]
        + [T.StructField(_CARRY_KEY + c, types[c]) for c in group_cols]
        + [T.StructField(_CARRY, T.LongType())])
    carry_df = spark.createDataFrame(_carries(summary), carry_schema)
    joined = ranged.withColumn("_local", local).join(F.broadcast(carry_df), _RANGE, "left")
    match = F.col(_CARRY).isNotNull()
    for c in group_cols:
        match = match & F.col(c).eqNullSafe(F.col(_CARRY_KEY + c))
    number = F.col("_local") + F.when(match, F.col(_CARRY)).otherwise(F.lit(0).cast("bigint"))
    return (joined.withColumn(out_col, number.cast("bigint"))
            .drop(_RANGE, _POS, "_local", _CARRY, *[_CARRY_KEY + c for c in group_cols]))


def tile_of_rank(rank: Column, n: int, buckets: int) -> Column:
    """``ntile(buckets)`` for a 1-based rank among ``n`` rows.

    With ``q = n div k`` and ``e = n mod k`` the first ``e`` tiles hold
    ``q + 1`` rows and the rest ``q``; so 7 rows give 1, 1, 2, 2, 3, 4, 5.
    """
    q, e = n // buckets, n % buckets
    big = e * (q + 1)
    return F.when(rank <= big, F.call_function("div", rank - 1, F.lit(q + 1)) + 1) \
            .otherwise(e + F.call_function("div", rank - 1 - big, F.lit(max(q, 1))) + 1) \
            .cast("int")


def tile_starts(n: int, buckets: int) -> list[int]:
    """The 1-based ranks at which the tiles of ``n`` rows begin; a tile without
    rows has none."""
    q, e = divmod(n, buckets)
    return [t * q + min(t, e) + 1 for t in range(buckets) if q or t < e]


def _tile_places(parts: Sequence[tuple], buckets: int) -> list[tuple[int, int]]:
    """Range and position of each row that opens a tile, from what each group has
    in each range: ``(range, first position, rows, *group)``."""
    sizes, before, places = Counter(), Counter(), []
    for _, _, rows, *group in parts:
        sizes[tuple(group)] += rows
    for part, first, rows, *group in sorted(parts, key=lambda p: p[:2]):
        seen = before[tuple(group)]
        places += [(part, first + start - seen - 1) for start in tile_starts(sizes[tuple(group)], buckets)
                   if seen < start <= seen + rows]
        before[tuple(group)] += rows
    return places


def _common_order(orders: Sequence[Sequence[str]]) -> list[str]:
    """All columns of ``orders``, so arranged that each order keeps its sequence."""
    sorter = TopologicalSorter()
    for cols in orders:
        for before, col in zip([None, *cols], cols):
            sorter.add(col, *([before] if before else []))
    return list(sorter.static_order())


def _order_copies(base: DataFrame, keep: Sequence[str], orders: Sequence[Sequence[str]]) -> tuple[DataFrame, list[str]]:
    """Each row laid out once per order, with the columns ``keep``, and the names of
    the columns to sort by.  Those that an order lacks are null there, so one sort
    serves all orders."""
    which = F.col(_ORDER)
    copies = base.select("*", F.explode(F.array(*[F.lit(i) for i in range(len(orders))])).alias(_ORDER))
    cols = _common_order(orders)
    keys = [F.when(which.isin([i for i, order in enumerate(orders) if c in order]), F.col(c)).alias(f"_key_{c}") for c in cols]
    return copies.select(*keep, _ORDER, *keys), [f"_key_{c}" for c in cols]


def _starts(found: DataFrame, group_cols: Sequence[str], orders: Sequence[Sequence[str]]) -> DataFrame:
    """``(*group_cols, starts)``: for each group and order the tuples that open its
    tiles, in fields ``s0, s1, ...``.  As small as the number of groups."""
    starts = [F.array_sort(F.collect_list(F.when(F.col(_ORDER) == i, _order_tuple(order, "_key_")))).alias(f"s{i}")
              for i, order in enumerate(orders)]
    return found.groupBy(*group_cols).agg(F.struct(*starts).alias("starts"))


def _tile_openers(base: DataFrame, group_cols: list[str], orders: Sequence[Sequence[str]], buckets: int,
                  ranges: int | None) -> DataFrame:
    """The ``_starts`` of the groups of ``base``."""
    groups = [*group_cols, _ORDER]
    copies, keys = _order_copies(base, group_cols, orders)
    ranged = _ranged(copies, groups + keys, ranges)
    parts = ranged.groupBy(_RANGE, *groups).agg(F.min(_POS).alias("first"), F.count("*").alias("rows"))
    places = _tile_places(parts.select(_RANGE, "first", "rows", *groups).collect(), buckets)
    found = ranged.join(F.broadcast(base.sparkSession.createDataFrame(places, f"{_RANGE} int, {_POS} bigint")), [_RANGE, _POS])
    return _starts(found, group_cols, orders)


def span_tile_starts(spans: DataFrame, first: str, last: str, group: str, orders: Sequence[Sequence[str]], buckets: int = 5,
                     ranges: int | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Where tiles start in groups that share rows: ``(group, starts)`` for ``tile_columns``.

    Each row of ``spans`` belongs to all groups numbered from its column ``first``
    to its column ``last``, for example to the dates on which it held.  Rows have
    the same order in all groups, so they are sorted once and not once per group.
    The members of each group are then counted in blocks of ``block_rows`` sorted
    rows, and only blocks in which a tile starts are looked at row by row.
    """
    copies, keys = _order_copies(spans, [first, last], orders)
    block = F.call_function("div", F.col(_POS) - 1, F.lit(block_rows))
    ranged = _ranged(copies, [_ORDER, *keys], ranges).withColumn(_BLOCK, block)
    place = [_ORDER, _RANGE, _BLOCK]
    counts = (ranged.groupBy(*place, first, last).agg(F.count("*").alias("rows"))
              .select(*place, "rows", F.explode(F.sequence(first, last)).alias(group))
              .groupBy(group, *place).agg(F.sum("rows").alias("rows")))
    whole = Window.partitionBy(group, _ORDER)
    counts = counts.withColumns({"n": F.sum("rows").over(whole), "before": F.sum("rows").over(whole.orderBy(_RANGE, _BLOCK)) - F.col("rows")})
    # As in tile_starts; the start of a tile without rows lies behind the last row.
    starts = F.array(*[F.expr(f"{t} * (n div {buckets}) + least({t}, n % {buckets}) + 1") for t in range(buckets)])
    sought = (counts.select(group, *place, "before", "rows", F.explode(starts).alias("start"))
              .filter("start > before and start <= before + rows").select(group, *place, (F.col("start") - F.col("before")).alias("nth")))
    members = ranged.join(F.broadcast(sought), place).filter(F.col(group).between(F.col(first), F.col(last)))
    number = F.row_number().over(Window.partitionBy(group, *place, "nth").orderBy(_POS))
    return materialize(_starts(members.withColumn("_number", number).filter("_number = nth"), [group], orders), "tile-starts")


def _order_tuple(cols: Sequence[str], prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + c).alias(f"c{i}") for i, c in enumerate(cols)])


def tile_columns(specs: Sequence[tuple[str, Sequence[str], bool]], starts: Column, buckets: int = 5) -> list[Column]:
    """The tile columns ``specs`` of rows that have the ``starts`` of their group beside them."""
    def tile(i: int, cols: Sequence[str], invert: bool) -> Column:
        own = _order_tuple(cols)
        opened = F.size(F.filter(starts[f"s{i}"], lambda start: start <= own))
        return (F.lit(buckets + 1) - opened if invert else opened).cast("int")

    return [tile(i, cols, invert).alias(out) for i, (out, cols, invert) in enumerate(specs)]


def add_tiles(base: DataFrame, specs: Sequence[tuple[str, Sequence[str], bool]], buckets: int = 5,
              group_cols: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Add one equal-count tile column per spec ``(out_col, order_cols, invert)``.

    Tiles are ``ntile(buckets)`` over the ascending, nulls-first order of
    ``order_cols``; ``invert`` gives ``buckets + 1 - tile``.  With
    ``group_cols`` each group is ranked by itself, for example each snapshot
    date; groups should be few, since a row per group reaches every task.

    All specs are ranked in one pass, so two of them must not order the same
    columns in opposite ways; such columns take a call each.  ``base`` is read
    three times: store it first if it is costly.
    """
    group_cols = list(group_cols)
    openers = materialize(_tile_openers(base, group_cols, [cols for _, cols, _ in specs], buckets, ranges), "tile-starts")
    if group_cols:
        known = openers.select(*[F.col(c).alias(f"_group_{c}") for c in group_cols], F.col("starts").alias("_starts"))
        same = [F.col(c).eqNullSafe(F.col(f"_group_{c}")) for c in group_cols]
        df = base.join(F.broadcast(known), same)
    else:
        df = base.withColumn("_starts", openers.scalar())

    return df.select(*base.columns, *tile_columns(specs, F.col("_starts"), buckets))
