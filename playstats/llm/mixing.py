"""Mix sources according to target weights that change over the course of training.

A source's schedule lists its weight at evenly spaced knots from the start of training to the end, with linear
interpolation between them. The integral of the schedule is the source's cumulative token demand. Its documents are
concatenated in a seeded random order, and each is assigned the position at which the cumulative demand reaches its
midpoint. Sorting by that position gives a stream that follows the schedules throughout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.llm.copies import pack_with_row_key, with_copy_index, join_original_rows
from playstats.llm.rows import running_totals, seeded_uniform, unpack_rows
from playstats.operators.joins import join_dimension
from playstats.scratch import materialize, transient

_RESULT_COLUMNS = ("size", "source_size", "target", "uses", "epoch", "position")


def count_words(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, as a proxy for the token count. Returns 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    source_column: str = "source",
) -> DataFrame:
    """Build the training stream, with one row per use of a document, globally sorted by ``position``.

    ``schedules`` maps each ``source`` to a ``schedule``, an array of weights; a single weight is constant. The token
    budget is ``budget`` times the total size, split across sources in proportion to their mean weights. Each target
    is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight. Documents are
    never split, so a source misses its target by at most half a document. The result is deterministic for given row
    values and seed, regardless of partitioning.

    Adds ``size``, ``source_size``, the source's ``target``, the document's number of ``uses``, the zero-based
    ``epoch`` of this use, and its ``position`` from 0 to 1, overwriting input columns with the same names. Unused
    documents appear once at the end, with a null epoch and position.

    A null source is treated as a regular source. Null or negative sizes and weights count as 0. Documents of size 0
    and sources without a schedule are not used. If a source has several schedules, the maximum applies. Duplicate
    rows and rows without an id are treated as separate documents, each ordered randomly within its source.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    group_key = F.struct(F.col(source_column).alias("source"))
    keyed_df = pack_with_row_key(
        docs, group=group_key, size=F.greatest(size.cast("long"), F.lit(0))
    )
    uses_df = _schedule_document_uses(
        keyed_df.drop("row"), schedules, budget, max_epochs, seed
    )
    stream_df = join_original_rows(uses_df, keyed_df).orderBy(
        F.asc_nulls_last("position"), "group", "place"
    )
    return unpack_rows(stream_df, *_RESULT_COLUMNS)


@transient
def _schedule_document_uses(
    keys: DataFrame, schedules: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Compute the stream without the row payloads: one row per use of each (``key``, ``copy``) pair."""
    indexed_df = with_copy_index(keys).withColumn(
        "place", seeded_uniform(seed, "key", "copy")
    )
    cumsum_df, source_totals = running_totals(
        indexed_df, F.col("size"), ties=["key", "copy"]
    )
    targets_df = _allocate_token_budget(source_totals, schedules, budget, max_epochs)
    df = join_dimension(
        cumsum_df.withColumnRenamed("total", "source_size"),
        targets_df,
        "group",
        "place",
        like=indexed_df,
    )

    midpoint = F.col("before") + F.col("size") / 2
    num_uses = F.when(
        F.col("size") > 0, F.ceil((F.col("target") - midpoint) / F.col("source_size"))
    ).otherwise(0)
    epochs = F.when(F.col("uses") > 0, F.sequence(F.lit(0), F.col("uses") - 1))
    uses_df = df.withColumn("uses", num_uses.cast("int")).withColumn(
        "epoch", F.explode_outer(epochs)
    )
    positioned_df = _with_position(
        uses_df, (F.col("epoch") * F.col("source_size") + midpoint) / F.col("target")
    )
    return positioned_df.select("key", "copy", "group", "place", *_RESULT_COLUMNS)


def _demand_curves(schedules: DataFrame) -> DataFrame:
    """Compute each source's ``rates`` and cumulative ``demand`` at two or more knots, and its mean ``weight``."""
    by_source = schedules.filter(F.size("schedule") > 0).groupBy(
        F.struct("source").alias("group")
    )
    weights = F.transform(
        F.max("schedule"), lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    knots = by_source.agg(
        F.when(F.size(weights) == 1, F.concat(weights, weights))
        .otherwise(weights)
        .alias("rates")
    )
    rates = F.col("rates")
    num_intervals = F.size("rates") - 1
    demand = F.aggregate(
        F.sequence(F.lit(1), num_intervals),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(acc, acc[i - 1] + (rates[i - 1] + rates[i]) / 2),
    )
    return knots.withColumn("demand", demand).withColumn(
        "weight", F.element_at("demand", -1) / num_intervals
    )


def _allocate_token_budget(
    source_totals: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the tokens per unit of weight until no more sources hit their cap."""
    limit = F.col("limit")
    weight = F.zeroifnull("weight")
    joined_df = source_totals.join(_demand_curves(schedules), "group", "left")
    limits_df = materialize(
        joined_df.withColumn(
            "limit", F.when(weight > 0, F.col("total") * max_epochs).otherwise(0)
        )
    )
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = limit <= weight * level
        remaining_tokens = F.sum("total") * float(budget) - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        tokens_per_weight = remaining_tokens / F.sum(F.when(~is_capped, weight))
        num_capped, next_level = limits_df.agg(
            F.count_if(is_capped), tokens_per_weight
        ).first()
        if num_capped <= prev_num_capped or next_level is None:
            return limits_df.select(
                "group",
                "rates",
                "demand",
                F.least(limit, weight * level).alias("target"),
            )
        level, prev_num_capped = next_level, num_capped


def _with_position(uses_df: DataFrame, fraction: Column) -> DataFrame:
    """Add the ``position`` where a source reaches ``fraction`` of its demand, which is quadratic between knots."""
    demand_df = uses_df.withColumn("need", fraction * F.element_at("demand", -1))
    num_intervals = F.size("rates") - 1
    knot_index = F.size(
        F.filter(
            F.slice("demand", 2, num_intervals - 1),
            lambda demand: demand <= F.col("need"),
        )
    )
    knot = F.col("knot")
    residual = F.col("need") - F.get("demand", knot)
    rate = F.get("rates", knot)
    end_rate = F.sqrt(
        F.greatest(
            rate * rate + 2 * (F.get("rates", knot + 1) - rate) * residual, F.lit(0.0)
        )
    )
    offset = F.when(residual == 0, 0.0).otherwise(2 * residual / (rate + end_rate))
    return demand_df.withColumn("knot", knot_index).withColumn(
        "position", (knot + offset) / num_intervals
    )
