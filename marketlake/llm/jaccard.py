"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

When all sets are sorted in one global order, rarest shingle first, similar sets must have
overlapping prefixes. Sets with the same size and prefix pass or fail this filter together, so they
are joined as one group, and only the candidate group pairs are expanded into members and verified
(Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

Shingles unique to one set sort first and can never match. Only their count is kept, which also
prunes most documents before the join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import DOCUMENT_KEYS, read_corpus, select_texts
from marketlake.llm.shingles import fingerprint_shingle_sets, shared_shingles
from marketlake.llm.staging import Stage, materialize_result, working_tables
from marketlake.operators.components import connected_components
from marketlake.operators.ranking import top_n_per_key
from marketlake.sources.scratch import broadcast_if_small

SHINGLE_WORDS = 5
MIN_PERCENT = 80

_ENTRIES_IN_A_BLOCK = 1024


def jaccard_components(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Return each `doc_id`, its `n_shingles` and `component_id` (the component's smallest id).

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    shingles of `shingle_size` words, or the whole word sequence if that is shorter. Two documents
    are linked if their Jaccard similarity is at least `min_percent` percent.

    To avoid all-pairs comparison within large near-duplicate clusters, each set is first compared
    with a few hub sets. The full join then only considers pairs across the resulting components.

    Text that is null or has no words matches nothing, and long texts are not truncated. Rows with a
    null id are excluded. Rows that share an id count as one document, using their largest set.
    Other columns are ignored. Empty input returns no rows.
    """
    with working_tables(documents.sparkSession) as stage:
        members, join = _prepare_join(documents, shingle_size, min_percent, stage)
        classes = stage(
            _merge_classes(join.singletons(), join.verified(join.pairs_with_hubs()))
        )
        remaining_links = stage(join.verified(join.pairs_between(classes)))
        if not remaining_links.isEmpty():
            classes = stage(_merge_classes(classes, remaining_links))
        components = classes.selectExpr("doc_id AS representative", "class")
        return materialize_result(
            members.join(components, "representative", "left").selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(class, representative) AS component_id",
            )
        )


def jaccard_links(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> tuple[DataFrame, DataFrame]:
    """Return the full similarity graph for `jaccard_components`, with identical sets deduplicated.

    The first DataFrame has each `doc_id`, its `n_shingles` and its `representative` (the smallest
    id with the same set). The second has every linked pair of representatives, `a` < `b`, with
    their `intersection` and `union` sizes.
    """
    with working_tables(documents.sparkSession) as stage:
        members, join = _prepare_join(documents, shingle_size, min_percent, stage)
        return (
            materialize_result(
                members.selectExpr("doc_id", "size AS n_shingles", "representative")
            ),
            materialize_result(join.verified(join.pairs_between(join.singletons()))),
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Keep one unchanged row per component (the smallest id), plus all rows with a null id."""
    components = jaccard_components(documents, shingle_size, min_percent)
    canonical_ids = components.filter("doc_id = component_id").select("doc_id")
    unique_docs = top_n_per_key(
        select_texts(documents).drop("text"), ["doc_id"], ["variant", F.hash("row")], 1
    )
    deduplicated = unique_docs.join(canonical_ids, "doc_id", "left_semi").select(
        "row.*"
    )
    return deduplicated.union(documents.filter("doc_id IS NULL"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the corpus into connected components at a Jaccard similarity threshold of 80%."""
    return jaccard_components(read_corpus(spark, data_dir, "documents"))


def _prepare_join(
    documents: DataFrame, shingle_size: int, min_percent: int, stage: Stage
) -> tuple[DataFrame, _GroupedPrefixJoin]:
    """Deduplicate identical sets and build the prefix join over their representatives."""
    if shingle_size < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Need at least one word in a shingle, and a percentage from 1 to 100."
        )
    texts = select_texts(documents).filter("doc_id IS NOT NULL")
    fingerprints = stage(fingerprint_shingle_sets(texts, shingle_size))
    members = stage(_assign_representatives(fingerprints, stage))
    representatives = members.filter("doc_id = representative")
    duplicates = fingerprints.select(*DOCUMENT_KEYS).join(
        representatives, DOCUMENT_KEYS, "left_anti"
    )
    texts = texts.join(broadcast_if_small(duplicates), DOCUMENT_KEYS, "left_anti")
    shared = stage(
        shared_shingles(
            texts, shingle_size, representatives.agg(F.sum("size")).first()[0] or 0
        )
    )

    sets = stage(
        _ordered_sets(
            shared, representatives.select("doc_id", "size"), min_percent, stage
        )
    )
    groups = sets.groupBy("group", "size", "shared", "prefix").agg(
        F.min("doc_id").alias("head")
    )
    return members, _GroupedPrefixJoin(sets, stage(groups), min_percent, stage)


def _assign_representatives(fingerprints: DataFrame, stage: Stage) -> DataFrame:
    largest_sets = top_n_per_key(
        fingerprints, ["doc_id"], [F.desc("size"), "digest", "variant"], 1
    )
    min_ids = stage(
        largest_sets.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    return largest_sets.join(min_ids, "digest", "left").selectExpr(
        *DOCUMENT_KEYS, "size", "coalesce(first, doc_id) AS representative"
    )


def _ordered_sets(
    shared: DataFrame, sizes: DataFrame, min_percent: int, stage: Stage
) -> DataFrame:
    """Prune sets with too few `shared` shingles, sort rarest first, and add `prefix` and `group`."""
    candidates = shared.groupBy("doc_id").count().join(sizes, "doc_id")
    candidates = broadcast_if_small(
        candidates.filter(f"100 * count >= {min_percent} * size").drop("count")
    )
    frequencies = stage(shared.groupBy("shingle").count())
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    prefix_length = F.expr(f"int(shared - ({min_percent} * size + 99) DIV 100 + 1)")
    return (
        shared.join(candidates, "doc_id")
        .join(frequencies, "shingle")
        .repartition("doc_id")
        .groupBy("doc_id", "size")
        .agg(F.array_distinct(sorted_shingles).alias("shingles"))
        .withColumn("shared", F.size("shingles").cast("long"))
        .filter(prefix_length > 0)
        .withColumn("prefix", F.slice("shingles", 1, prefix_length))
        .withColumn("group", F.xxhash64("size", "shared", "prefix"))
    )


def _merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Merge classes connected by (`a`, `b`) links, relabelling them with the smallest class id."""
    components = connected_components(links.select("a", "b"))
    joined = classes.join(
        components.selectExpr("node AS class", "smallest"), "class", "left"
    )
    return joined.selectExpr("doc_id", "group", "coalesce(smallest, class) AS class")


@dataclass(frozen=True)
class _GroupedPrefixJoin:
    """Prefix-filtered self-join of sorted sets. A `class` labels sets known to be connected.

    Candidate pairs have the columns `doc_a` and `doc_b`, with their classes in `a` and `b`.
    """

    sets: DataFrame
    groups: DataFrame
    percent: int
    stage: Stage

    def singletons(self) -> DataFrame:
        """Assign each set to its own class."""
        return self.sets.selectExpr("doc_id", "group", "doc_id AS class")

    def pairs_with_hubs(self) -> DataFrame:
        """Pair each set with its group head and each prefix shingle's hub (most central set)."""
        entries = self._prefix_entries()
        most_central = F.max(
            F.struct((F.col("rest") / F.col("size")), "head", "size", "rest")
        )
        hubs = entries.groupBy("shingle").agg(
            most_central.alias("y"), F.count("*").alias("groups")
        )
        hubs = self.stage(hubs.filter("groups > 1").select("shingle", "y"))
        group_hubs = (
            entries.selectExpr("shingle", "struct(group, size, rest) AS x")
            .join(hubs, "shingle")
            .filter(self._may_link())
            .select("x.group", "y.head")
            .union(self.groups.select("group", "head"))
            .distinct()
        )
        pairs = self.sets.join(group_hubs, "group").filter("doc_id != head")
        return pairs.selectExpr(
            "doc_id AS doc_a", "head AS doc_b", "doc_id AS a", "head AS b"
        )

    def pairs_between(self, classes: DataFrame) -> DataFrame:
        """Return all distinct cross-class pairs of sets whose groups pass the filters."""
        group_classes = self.stage(classes.select("group", "class").distinct())
        groups = group_classes.groupBy("group").agg(
            F.expr("if(count(*) = 1, min(class), null) AS class")
        )
        mixed_groups = groups.filter("class IS NULL").selectExpr(
            "group AS group_a", "group AS group_b"
        )
        return (
            self.stage(self._group_pairs(groups).union(mixed_groups))
            .join(group_classes.toDF("group_a", "a"), "group_a")
            .join(group_classes.toDF("group_b", "b"), "group_b")
            .filter("if(group_a = group_b, a < b, a != b)")
            .join(classes.toDF("doc_a", "group_a", "a"), ["group_a", "a"])
            .join(classes.toDF("doc_b", "group_b", "b"), ["group_b", "b"])
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return classes `a` < `b` and intersection and union sizes for matching candidates."""
        sets = self.sets.select("doc_id", "size", "shingles")
        return (
            candidates.join(sets.toDF("doc_a", "size_a", "shingles_a"), "doc_a")
            .join(sets.toDF("doc_b", "size_b", "shingles_b"), "doc_b")
            .selectExpr(
                "least(a, b) AS low",
                "greatest(a, b) AS high",
                "bigint(size(array_intersect(shingles_a, shingles_b))) AS common",
                "size_a + size_b - common AS either",
            )
            .filter(f"100 * common >= {self.percent} * either")
            .toDF("a", "b", "intersection", "union")
        )

    def _prefix_entries(self) -> DataFrame:
        """Explode each group's prefix. `rest` is the suffix length starting at that shingle."""
        return self.groups.selectExpr(
            "*", "posexplode(prefix) AS (position, shingle)"
        ).selectExpr("shingle", "group", "head", "size", "shared - position AS rest")

    def _may_link(self) -> str:
        """Build the SQL positional filter, assuming `x` and `y` are the first common shingle."""
        return f"{100 + self.percent} * least(x.rest, y.rest) >= {self.percent} * (x.size + y.size)"

    def _group_pairs(self, classes: DataFrame) -> DataFrame:
        """Return group pairs that pass the prefix and positional filters, except within one class.

        `x` is the group with the smaller set size, so it can be indexed on a shorter prefix.
        """
        entries = self.stage(self._prefix_entries().drop("head").join(classes, "group"))
        tiled = _tile_prefix_entries(entries, self.stage)
        index_side = tiled.toDF("shingle", "block_x", "block_y", "x").filter(
            f"{100 + self.percent} * x.rest >= {2 * self.percent} * x.size"
        )
        probe_side = tiled.toDF("shingle", "block_y", "block_x", "y")
        return (
            index_side.join(probe_side, ["shingle", "block_x", "block_y"])
            .filter(
                "(x.size, x.group) < (y.size, y.group) AND coalesce(x.class != y.class, true)"
            )
            .filter(self._may_link())
            .selectExpr("x.group AS group_a", "y.group AS group_b")
            .distinct()
        )


def _tile_prefix_entries(entries: DataFrame, stage: Stage) -> DataFrame:
    """Replicate each prefix `entry`, keyed by `shingle`, `own` block and `other` block to join.

    Each shingle's entries are split into blocks to spread skewed keys across tasks. Entries in its
    largest class are `settled`: they get separate blocks, which are never joined to each other.
    """
    largest_class_size = "if(max_by(class, count) IS NULL, 0, max(count))"
    unresolved_shingles = stage(
        entries.groupBy("shingle", "class")
        .count()
        .groupBy("shingle")
        .agg(
            F.expr("max_by(class, count) AS largest"),
            F.expr(
                f"ceil({largest_class_size} / {_ENTRIES_IN_A_BLOCK}) AS settled_blocks"
            ),
            F.expr(
                f"ceil((sum(count) - {largest_class_size}) / {_ENTRIES_IN_A_BLOCK}) AS open_blocks"
            ),
        )
        .filter("open_blocks > 0")
    )
    return (
        entries.join(unresolved_shingles, "shingle")
        .withColumn("settled", F.expr("coalesce(class = largest, false)"))
        .selectExpr(
            "shingle",
            "if(settled, -1 - pmod(group, settled_blocks), pmod(group, open_blocks)) AS own",
            "explode(sequence(if(settled, 0, -settled_blocks), open_blocks - 1)) AS other",
            "struct(size, group, class, rest) AS entry",
        )
    )
