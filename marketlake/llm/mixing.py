"""Mix sources to target weights by pivotal sampling (dependent rounding), in pure Spark SQL.

All documents in a source have the same, usually fractional, expected number of copies. Each pivotal
step randomly transfers mass, measured in words, between two fractions until one is 0 or 1,
preserving the total mass and both expectations (Deville and Tillé, 1998; Srinivasan, 2001). The
remaining fraction is paired with the next. The steps run as a tree aggregation per source, where
each node passes only one fraction to its parent, so a source of any size is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import WORD_PATTERN, read_corpus, text_or_empty
from marketlake.llm.staging import materialize_result
from marketlake.operators.ranking import with_global_rank
from marketlake.sources.scratch import broadcast_if_small

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
FAN_IN = 128

_UNIT = "struct<doc_id: long>"
_NODE = f"struct<winners: array<{_UNIT}>, entrant: struct<size: long, unit: {_UNIT}, mass: double>>"


def plan_mixture(
    documents: DataFrame,
    weights: Sequence[float] | Column = WEIGHTS,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    A budget of `share` times the corpus word count is split across sources by weight. `weights` is
    an expression over `source`, or a sequence assigned cyclically to the sources in code point
    order. Each target is capped at `max_copies` times the source size, and the excess is
    redistributed by weight. A source's sampled word count differs from its target by less than one
    of its documents. The plan is deterministic for a given seed, regardless of partitioning.

    Returns one row per input row: `doc_id`, `source`, `size` in words, `source_size`, the source's
    `target`, `copies`, and the sampled word count `taken`. A null source is treated as a separate
    source and sorts last. Texts that are null or have no words, and sources without a positive
    weight, are never sampled. Long texts are not truncated. Rows of a source with the same id,
    including null, are rounded as one document. Other columns are ignored, and empty input returns
    no rows.
    """
    if fan_in < 2:
        raise ValueError("A node of the tree must join at least two fractions.")
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = materialize_result(documents.select(*_keys(), size))
    sources = _allocate_targets(
        _weighted_sources(doc_sizes, weights), share, max_copies
    )
    rate = F.least(F.lit(max_copies), F.try_divide("target", "source_size"))
    sources = broadcast_if_small(sources.withColumn("rate", rate))

    units = (
        doc_sizes.filter("size > 0")
        .groupBy("stratum", "unit")
        .agg(F.sum("size").alias("size"))
    )
    fractional_units = units.join(sources.filter("rate % 1 > 0"), "stratum")
    max_source_docs = sources.agg(F.max("documents")).first()[0] or 0
    rounded_up = _pivotal_sample(
        fractional_units, max_source_docs, seed, fan_in
    ).withColumn("extra", F.lit(1))

    copies_expr = "if(size > 0, int(rate) + coalesce(extra, 0), 0)"
    return (
        doc_sizes.join(rounded_up, ["stratum", "unit"], "left")
        .join(sources, "stratum")
        .selectExpr(
            "unit.doc_id",
            "stratum.source",
            "size",
            "source_size",
            "target",
            f"{copies_expr} AS copies",
            f"size * {copies_expr} AS taken",
        )
    )


def apply_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document row, unchanged, according to its `copies` in the plan."""
    copy_counts = plan.filter("copies > 0").select(*_keys(), "copies").distinct()
    return (
        documents.select(*_keys(), F.struct("*").alias("row"))
        .join(copy_counts, ["stratum", "unit"])
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 1, 2, 3."""
    plan = plan_mixture(read_corpus(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _keys() -> list[Column]:
    """Return the source and id join keys, each wrapped in a struct to make joins null-safe."""
    return [
        F.struct(F.col("source").cast("string").alias("source")).alias("stratum"),
        F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("unit"),
    ]


def _weighted_sources(
    doc_sizes: DataFrame, weights: Sequence[float] | Column
) -> DataFrame:
    sources = (
        doc_sizes.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("source", F.col("stratum.source"))
    )
    if not isinstance(weights, Column):
        sources = with_global_rank(sources, [F.asc_nulls_last("source")], "rank")
        weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
        weights = F.get(F.lit([float(weight) for weight in weights]), weight_idx)
    weight = F.greatest(weights.cast("double"), F.lit(0.0)).alias("weight")
    return sources.select("stratum", "source_size", "documents", weight)


def _allocate_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Set targets by water-filling: raise words per unit weight until no new source is capped."""
    cap = F.col("source_size") * max_copies
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * level >= cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = max(level, (share * total_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped


def _pivotal_sample(
    fractional_units: DataFrame, max_source_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Return `stratum` and `unit` for the units rounded up. `mass` is the fraction in words."""
    candidates = fractional_units.selectExpr(
        "stratum", "documents", "struct(size, unit, rate % 1 * size AS mass) AS entrant"
    )
    selected, subtree_size = [], 1
    while subtree_size < max_source_docs:
        subtree_size *= fan_in
        unit_hash = F.xxhash64("entrant.unit", F.lit(seed), F.lit(subtree_size))
        nodes = candidates.groupBy(
            "stratum",
            "documents",
            F.pmod(unit_hash, F.ceil(F.col("documents") / subtree_size)),
        ).agg(F.sort_array(F.collect_list("entrant"), asc=False).alias("entrants"))
        results = materialize_result(
            nodes.select(
                "stratum", "documents", _run_pivotal_rounds(seed).alias("node")
            )
        )
        selected.append(
            results.select("stratum", F.explode("node.winners").alias("unit"))
        )
        candidates = results.select("stratum", "documents", "node.entrant")

    last = F.col("entrant")
    rounds_up = (
        _uniform(seed, F.col("stratum"), last["unit"]) * last["size"] < last["mass"]
    )
    return reduce(
        DataFrame.union,
        selected,
        candidates.filter(rounds_up).select("stratum", "entrant.unit"),
    )


def _run_pivotal_rounds(seed: int) -> Column:
    """Reduce a node's candidates to the selected units (`winners`) and one undecided `entrant`.

    The longest documents are paired first, which tends to leave a short one for the final rounding.
    """

    def round_pair(state: Column, candidate: Column) -> Column:
        pivot = state["entrant"]
        gain = F.least(pivot["size"] - pivot["mass"], candidate["mass"])
        loss = F.least(candidate["size"] - candidate["mass"], pivot["mass"])
        pivot_gains = (
            _uniform(seed, pivot["unit"], candidate["unit"]) * (gain + loss) < loss
        )
        return F.when(
            pivot_gains, _transfer_mass(state["winners"], pivot, candidate)
        ).otherwise(_transfer_mass(state["winners"], candidate, pivot))

    initial = F.expr(
        "struct(slice(entrants.unit, 1, 0) AS winners, entrants[0] AS entrant)"
    )
    return F.aggregate(
        F.expr("slice(entrants, 2, size(entrants))"), initial.cast(_NODE), round_pair
    )


def _transfer_mass(selected: Column, recipient: Column, donor: Column) -> Column:
    """Transfer mass until the recipient rounds to 1 (selected) or the donor to 0 (dropped)."""

    def make_state(units: Column, pivot: Column, mass: Column) -> Column:
        return F.struct(
            units.alias("winners"), pivot.withField("mass", mass).alias("entrant")
        )

    total = recipient["mass"] + donor["mass"]
    rounded_up = make_state(
        F.array_append(selected, recipient["unit"]), donor, total - recipient["size"]
    )
    return F.when(total >= recipient["size"], rounded_up).otherwise(
        make_state(selected, recipient, total)
    )


def _uniform(seed: int, *keys: Column) -> Column:
    """Hash the seed and keys to a deterministic uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)
