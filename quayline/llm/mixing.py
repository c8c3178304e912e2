"""Interleave sources in fixed proportions with Pfair scheduling (Baruah et al., 1996). Uses only DataFrame functions.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. For a source with share w of the
mix, block j (zero-based) has release time floor(j / w) and exclusive deadline ceil((j + 1) / w). Each slot is assigned
to the released block with the earliest deadline. After t slots, a source has therefore received more than w * t - 1
and fewer than w * t + 1 blocks.

Weights are integers, so the schedule repeats with a period equal to their sum. Only one period is simulated; each
block's slot is then computed arithmetically, regardless of the number of blocks.

A period fits a limited number of sources, so the rest are pooled into one block queue (``lane``). In a balanced mix,
pooling only affects ordering: each source is sampled against its own quota and scheduled at a rate proportional to it.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.execution import materialize
from quayline.functions.columns import Expression, as_column, alias_columns
from quayline.operators.joins import null_safe_join
from quayline.session import shuffle_partitions

# Maximum sum of the weights. This also caps the row count of the broadcast schedule.
MAX_PERIOD = 10_000

# Split each source into this many hash ranges per shuffle partition so that a large source does not skew one task.
RANGES_PER_TASK = 8

_SHUFFLE_ORDER = ["draw", "doc_id", "source"]
_MIDPOINT_SQL = "(offset + size * 0.5BD)"


@dataclass(frozen=True)
class Recipe:
    """Source weights and size budget for a mix.

    Attributes:
        weights: Relative weight per source. The ``None`` key pools all unlisted sources, including null.
        budget: Target size of the mix. Each source's allocation is met to within half a document. If unset,
            every document of a weighted source is selected.
        size: Size expression for weights and budget, such as a token count column. Each document counts as at least 1.
    """

    weights: Mapping[str | None, int]
    budget: int | None = None
    size: Expression = "length(text)"

    def __post_init__(self) -> None:
        if not all(
            isinstance(weight, int) and weight > 0 for weight in self.weights.values()
        ):
            raise ValueError("weights are positive whole numbers, such as percentages")
        if not 0 < self.period <= MAX_PERIOD:
            raise ValueError(f"the weights must add up to between 1 and {MAX_PERIOD}")

    @property
    def period(self) -> int:
        """The number of slots after which the schedule repeats."""
        return sum(self.weights.values())


@dataclass(frozen=True, kw_only=True)
class BalancedRecipe(Recipe):
    """A recipe with a separate quota for every source, including pooled ones. Weights only control ordering.

    Attributes:
        level: Quota cap. A source's quota is the smaller of its size and this cap, met to within half a document.
        pooled: Total quota of the sources not listed in ``weights``.
    """

    level: int
    pooled: int


def build_balanced_recipe(
    documents: DataFrame,
    keep: float = 0.8,
    size: Expression = "length(text)",
    max_sources: int = 200,
) -> BalancedRecipe:
    """Build the most evenly balanced recipe that retains the fraction ``keep`` of the corpus without oversampling.

    Small sources are kept in full and large ones are downsampled to a common cap, for any number of sources. The
    ``max_sources`` largest get their own weights. The rest, the null source and any source whose weight would be
    below 1 are pooled into one lane, which does not affect which documents are selected.
    """
    source_sizes = materialize(
        _select_with_size(documents, size)
        .groupBy("source")
        .agg(*alias_columns(size="sum(size)"))
    )
    cap, budget = _find_quota_cap(source_sizes, keep)
    period = MAX_PERIOD // 2
    top_sources = (
        source_sizes.filter("source IS NOT NULL")
        .orderBy(F.desc("size"), "source")
        .take(max_sources)
    )
    quotas = {
        source: min(total, cap)
        for source, total in top_sources
        if min(total, cap) * period >= budget
    }
    if pooled_quota := budget - sum(quotas.values()):
        quotas[None] = pooled_quota
    weights = {
        source: max(round(quota * period / budget), 1)
        for source, quota in quotas.items()
    }
    return BalancedRecipe(weights, budget, size, level=cap, pooled=pooled_quota)


def build_mix_schedule(
    documents: DataFrame, recipe: Recipe, block_size: int = 4096, seed: int = 0
) -> DataFrame:
    """Compute each document's position in the mix. A document is assigned to the block in which it starts.

    An exhausted source leaves its slots empty, so the others keep their proportions. Null or empty text has size 1,
    and a long text spans as many of its source's blocks as needed. Duplicate rows and rows with a null id each get
    a position. Other columns are ignored, and empty input returns an empty result.

    Returns:
        One row per input row with ``doc_id``, ``source``, ``size`` and the source's ``target_share``; the ``block``
        within the source and its ``release``, ``deadline`` and ``slot``; the unique sort key ``position``; and whether
        the row is ``selected`` within the budget. Unweighted sources are not selected and have null schedule columns.
        Pooled sources share blocks, but in a balanced mix each still has its own ``target_share``.
    """
    return _place(_select_with_size(documents, recipe.size), recipe, block_size, seed)


def mix_sources(
    documents: DataFrame, recipe: Recipe, block_size: int = 4096, seed: int = 0
) -> DataFrame:
    """Return the documents selected by :func:`build_mix_schedule`, in schedule order and with all their columns."""
    scheduled = _place(
        _select_with_size(documents, recipe.size, F.struct("*").alias("row")),
        recipe,
        block_size,
        seed,
    )
    return scheduled.filter("selected").orderBy("position").select("row.*")


def _select_with_size(
    documents: DataFrame, size: Expression, *extra_cols: Column
) -> DataFrame:
    clamped_size = F.greatest(as_column(size).cast("bigint"), F.lit(1))
    return documents.select(
        "doc_id",
        *alias_columns(source="string(source)", size=clamped_size),
        *extra_cols,
    )


def _find_quota_cap(source_sizes: DataFrame, keep: float) -> tuple[int, int]:
    """Return the smallest cap that retains the fraction ``keep`` of the total size, and the sum of quotas (at least 1).

    Uses Newton's method: each iteration spreads the shortfall across the sources that still exceed the cap.
    """
    total_size, num_above_cap = source_sizes.selectExpr(
        "nvl(sum(size), 0)", "count(*)"
    ).first()
    target_size = min(max(round(keep * total_size), 1), total_size)
    cap = 0
    allocated = 0
    while allocated < target_size:
        cap += (target_size - allocated + num_above_cap - 1) // num_above_cap
        allocated, num_above_cap = source_sizes.selectExpr(
            f"sum(least(size, {cap}))", f"count_if(size > {cap})"
        ).first()
    return cap, max(allocated, 1)


def _place(df: DataFrame, recipe: Recipe, block_size: int, seed: int) -> DataFrame:
    sources = sorted(source for source in recipe.weights if source is not None)
    period = recipe.period
    weights = [
        recipe.weights.get(None, 0),
        *(recipe.weights[source] for source in sources),
    ]
    lane = F.coalesce(
        F.array_position(F.lit(sources).cast("array<string>"), F.col("source")),
        F.lit(0),
    ).cast("int")
    range_bits = (RANGES_PER_TASK * shuffle_partitions(df.sparkSession)).bit_length()
    hashed = df.select(
        "*",
        *alias_columns(
            lane=lane,
            draw=f"xxhash64(doc_id, size, {seed})",
            stretch=f"shiftright(draw, {64 - range_bits})",
        ),
    ).withColumn("weight", F.nullif(F.get(F.lit(weights), F.col("lane")), F.lit(0)))
    with_offsets = (
        _apply_source_quotas(hashed, recipe, 2**range_bits)
        if isinstance(recipe, BalancedRecipe)
        else _apply_budget(hashed, recipe)
    )
    blocks = with_offsets.select(
        "*",
        *alias_columns(
            block=f"if(weight > 0, offset div {block_size}, NULL)",
            turn="block % weight",
        ),
    )
    return blocks.join(
        F.broadcast(_build_period_schedule(df.sparkSession, weights)),
        ["lane", "turn"],
        "left",
    ).select(
        *df.columns,
        *alias_columns(
            target_share=f"weight / {period} * part_of_lane",
            block="block",
            release=f"block * {period} div weight",
            deadline=f"((block + 1) * {period} + weight - 1) div weight",
            slot=f"block div weight * {period} + step",
            position=f"slot * {block_size} + offset % {block_size}",
            selected="weight IS NOT NULL AND fits",
        ),
    )


def _apply_budget(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Add each row's ``offset`` in its lane and a ``fits`` flag for rows within the lane's share of the budget."""
    within_budget = (
        "true"
        if recipe.budget is None
        else f"{_MIDPOINT_SQL} * {recipe.period} <= {recipe.budget}BD * weight"
    )
    return _with_group_offsets(df, ["lane"], _SHUFFLE_ORDER).select(
        "*", *alias_columns(fits=within_budget, part_of_lane="1D")
    )


def _apply_source_quotas(
    df: DataFrame, recipe: BalancedRecipe, num_ranges: int
) -> DataFrame:
    """Add each row's ``offset`` in its lane and a ``fits`` flag for rows within their source's quota.

    A pooled document's release time is the fraction of its source's quota consumed before it, and its deadline is the
    next document's release time. Its sort key, ``moment``, is sampled between the two; otherwise all single-document
    sources would sort last. Rows over quota sort after all rows within quota.
    """
    with_offsets = _with_group_offsets(df, ["lane", "source"], _SHUFFLE_ORDER).select(
        "*",
        *alias_columns(
            fits=f"{_MIDPOINT_SQL} <= {recipe.level}",
            quota=f"least(total, {recipe.level})",
            part_of_lane=f"if(lane = 0, try_divide(quota, {recipe.pooled}), 1D)",
        ),
    )
    if not recipe.pooled:
        return with_offsets
    jitter = f"pmod(xxhash64(draw, source), {2**32}) / {2**32}"
    quota_progress = f"(offset + {jitter} * least(size, quota - offset)) / quota"
    sort_key = f"if(fits, {quota_progress}, 1 + (offset + {jitter} * size) / total)"
    pooled = with_offsets.filter("lane = 0").withColumn("moment", F.expr(sort_key))
    pooled = pooled.withColumn("stretch", F.floor(F.col("moment") * num_ranges)).drop(
        "offset", "total"
    )
    return with_offsets.filter("lane > 0").unionByName(
        _with_group_offsets(pooled, ["lane"], ["moment", *_SHUFFLE_ORDER]).drop(
            "moment"
        )
    )


def _with_group_offsets(
    df: DataFrame, group_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Add each row's ``offset`` in its group and the group's ``total``, using prefix sums within and across ranges."""

    def sum_preceding_sizes(partition_cols: list[str], order_cols: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - F.col("size")

    range_keys = [*group_cols, "stretch"]
    range_sizes = df.groupBy(*range_keys).agg(*alias_columns(size="sum(size)"))
    sum_cols = alias_columns(
        start=sum_preceding_sizes(group_cols, ["stretch"]),
        total=F.sum("size").over(Window.partitionBy(*group_cols)),
    )
    with_range_start = null_safe_join(
        df, materialize(range_sizes.select(*range_keys, *sum_cols)), range_keys, "left"
    )
    return with_range_start.withColumn(
        "offset", F.col("start") + sum_preceding_sizes(range_keys, order_cols)
    ).drop("start")


def _build_period_schedule(spark: SparkSession, weights: list[int]) -> DataFrame:
    """Simulate one period of earliest-deadline-first scheduling, mapping each ``lane`` and ``turn`` to its ``step``."""
    period = sum(weights)
    lanes = [lane for lane, weight in enumerate(weights) if weight]
    initial_blocks_sql = ", ".join(
        f"named_struct('lane', {lane}, 'weight', {weights[lane]}, 'turn', 0L)"
        for lane in lanes
    )
    earliest_deadline_sql = f"""array_min(transform(
        filter(state.waiting, block -> block.turn * {period} div block.weight <= step),
        block -> struct(((block.turn + 1) * {period} + block.weight - 1) div block.weight AS deadline,
                        block.lane AS lane, block.turn AS turn)))"""
    schedule_sql = f"""aggregate(
        sequence(0, {period - 1}),
        named_struct('waiting', array({initial_blocks_sql}),
                     'served', CAST(array() AS array<struct<deadline bigint, lane int, turn bigint>>)),
        (state, step) -> transform(array({earliest_deadline_sql}), chosen -> named_struct(
            'waiting', transform(state.waiting, block -> named_struct(
                'lane', block.lane, 'weight', block.weight, 'turn', block.turn + int(block.lane = chosen.lane))),
            'served', array_append(state.served, chosen)))[0],
        state -> state.served)"""
    schedule = spark.range(1, numPartitions=1).select(
        F.posexplode(F.expr(schedule_sql)).alias("step", "block")
    )
    return schedule.select("block.lane", "block.turn", "step")
