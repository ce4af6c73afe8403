"""Mix sources to target weights using capped water-filling and seeded resampling.

Planning uses only ids and sizes and produces one row per source. Each document's repeat count
follows from a comparison against that row, so the texts are never sorted or grouped.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from aftercare.functions.randomness import ticket
from aftercare.llm.expressions import id_nulls_last, unwrap_documents, wrap_documents
from aftercare.llm.text import word_count
from aftercare.operators.joins import lookup_join, lookup_join_materialised
from aftercare.operators.ordering import with_row_number, with_running_totals
from aftercare.schema import SEED
from aftercare.sources.storage import materialise

# Adds a ``weight`` column to a DataFrame that has one row per ``source`` and a ``source_size`` column.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up sources by name. Unlisted and null sources get ``default_weight``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit(list(map(float, weights.values())))
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(try_element_at(weight_map, "source"), lit(default_weight))
    )


def rotating_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = get(
            lit(list(map(float, weights))),
            ((col("place") - 1) % len(weights)).cast("int"),
        )
        return (
            with_row_number(sources, [], [asc_nulls_last("source")])
            .withColumn("weight", weight)
            .drop("place")
        )

    return add_weights


@dataclass(frozen=True)
class MixResult:
    """``documents`` has each input row once per time it is sampled. ``draws`` has each input row's repeat count."""

    documents: DataFrame
    draws: DataFrame


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    max_epochs: int = 3,
    seed: int = SEED,
) -> MixResult:
    """Sample ``volume`` times the corpus word count, allocated across sources by weight.

    Every document is repeated once per full epoch of its source. The remaining partial epoch is filled
    with documents in seeded random order while they fit, plus the one that best closes the remaining
    gap. Each source is therefore within half a document of its target, and no text is truncated.

    ``draws`` has ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``repeats`` and
    ``taken``. A null text has size 0, null is treated as its own source, and a source with no words or
    zero weight is not sampled. Within a source, rows with the same id or a null id are sampled together.
    """
    # Null-safe join key, so rows with a null source also match.
    source_key = coalesce(concat(lit("+"), "source"), lit("")).alias("source_key")
    sample_key = ticket(id_nulls_last(), "mix", seed).alias("ticket")
    doc_sizes = materialise(
        docs.select(
            "doc_id",
            "source",
            word_count(col("text")).alias("size"),
            source_key,
            sample_key,
        )
    )
    sources = materialise(
        weighting(
            doc_sizes.groupBy("source", "source_key").agg(
                F.sum("size").alias("source_size")
            )
        )
    )
    plan = materialise(
        _plan_sampling(
            doc_sizes, allocate_source_targets(sources, volume, max_epochs), max_epochs
        )
    )

    in_partial_epoch = (col("ticket") <= col("last_ticket")) | (
        col("ticket") == col("closing_ticket")
    )
    repeats = col("whole_epochs") + when(in_partial_epoch, 1).otherwise(0)
    count_columns = {"repeats": repeats, "taken": repeats * col("size")}
    draws = lookup_join_materialised(doc_sizes, plan, ["source_key"]).withColumns(
        count_columns
    )
    docs_with_plan = lookup_join_materialised(
        wrap_documents(docs, source_key, sample_key), plan, ["source_key"]
    )
    return MixResult(
        unwrap_documents(
            docs_with_plan.select("document", explode(array_repeat(lit(0), repeats)))
        ),
        draws.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
        ),
    )


def allocate_source_targets(
    sources: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its share by ``weight``, capped at ``max_epochs`` times its ``source_size``.

    The excess from capped sources is redistributed to the others (water-filling) until no further source
    reaches its cap. If every source is capped, the targets sum to less than the requested volume.
    """
    weight = col("weight")
    cap = (col("source_size") * max_epochs).cast("double")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (level * weight >= cap)
        remaining_budget = F.sum("source_size") * volume - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        next_level_expr = try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        next_level, min_cap_level = sources.agg(
            next_level_expr, F.min(when(~is_capped, try_divide(cap, weight)))
        ).first()
        converged = next_level is None or next_level <= max(level, min_cap_level)
        level = max(level, next_level or 0.0)
        if converged:
            return sources.withColumn("target", least(level * weight, cap))


def _plan_sampling(
    doc_sizes: DataFrame, targets: DataFrame, max_epochs: int
) -> DataFrame:
    """Return one row per source with its number of full epochs and the sampling keys of its partial epoch.

    The partial epoch includes every key up to ``last_ticket``, plus ``closing_ticket``, the key that best
    closes the remaining gap to the target.
    """
    full_epochs = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
    remainder = when(
        full_epochs < max_epochs, col("target") - full_epochs * col("source_size")
    ).otherwise(0.0)
    targets = targets.select(
        "source_key",
        "source_size",
        "target",
        full_epochs.alias("whole_epochs"),
        remainder.alias("fraction"),
    )
    key_sizes = doc_sizes.groupBy("source_key", "ticket").agg(
        F.sum("size").alias("size")
    )
    key_sizes = materialise(
        with_running_totals(key_sizes, ["source_key"], ["ticket"], drawn=col("size"))
    )

    within_budget = (col("fraction") > 0) & (col("drawn") <= col("fraction"))
    cutoffs = (
        lookup_join(key_sizes, targets, ["source_key"])
        .groupBy(*targets.columns)
        .agg(
            F.max(when(within_budget, col("ticket"))).alias("last_ticket"),
            (
                col("fraction") - zeroifnull(F.max(when(within_budget, col("drawn"))))
            ).alias("gap"),
        )
    )
    abs_error = F.abs(col("size") - col("gap"))
    best_fit = F.min(
        when(
            ~within_budget & (abs_error < col("gap")),
            struct(abs_error.alias("miss"), "ticket"),
        )
    )
    return (
        lookup_join(key_sizes, cutoffs, ["source_key"])
        .groupBy(*cutoffs.columns)
        .agg(best_fit["ticket"].alias("closing_ticket"))
    )
