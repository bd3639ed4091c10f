"""Multi-level bill of materials traversal that handles cycles and avoids building the full transitive closure.

A top product (root) is a material with no parent, a leaf is a component with no children, and every other node is
an assembly. Roots with the same child assemblies share their descendants, and components with the same parent
assemblies share their ancestors. Each such group is traversed once, which keeps widely shared assemblies cheap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.operators.rows import union_all
from packlens.operators.skew import (
    fits_broadcast,
    lookup_join,
    many_to_many_join,
    salted_join,
)
from packlens.schemas import CATEGORY, COMPONENT, MATERIAL
from packlens.sources.scratch import materialize


def get_material_edges(lines: DataFrame) -> DataFrame:
    """Return the distinct edges from each material to its direct components."""
    return (
        lines.select(MATERIAL, COMPONENT)
        .filter(F.isnotnull(MATERIAL) & F.isnotnull(COMPONENT))
        .distinct()
    )


def get_categorized_edges(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Return the edges with their component's ``category``, which is null for uncategorised or unknown components."""
    categories = components.select(COMPONENT, F.col(CATEGORY.label).alias("category"))
    return salted_join(
        materialize(get_material_edges(lines)),
        categories,
        [COMPONENT],
        "left",
        [MATERIAL],
    )


def _with_root_and_leaf_flags(edges: DataFrame) -> DataFrame:
    """Flag edges that start at a root (``from_top``) and edges that end at a leaf (``to_leaf``)."""
    flagged_edges = materialize(edges)
    endpoints = flagged_edges.select(
        F.posexplode(F.array(MATERIAL, COMPONENT)).alias("side", "number")
    )
    nodes = endpoints.groupBy("number").agg(
        (F.min("side") == F.max("side")).alias("is_one_sided")
    )
    assemblies = materialize(nodes.filter(~F.col("is_one_sided")))
    can_broadcast = fits_broadcast(assemblies)
    for key, flag in ((MATERIAL, "from_top"), (COMPONENT, "to_leaf")):
        flagged_edges = lookup_join(
            flagged_edges, assemblies.toDF(key, flag), key, "left", can_broadcast
        ).fillna({flag: True})
    return materialize(flagged_edges)


def _group_by_member_set(
    edges: DataFrame, owner_col: str, member_col: str, name: str
) -> DataFrame:
    """Assign each ``owner_col`` value a group id, in column ``name``, shared by all owners with the same member set.

    The id is a 128-bit checksum of the members, so it supports partial aggregation regardless of the set's size.
    """
    hash_parts = (
        F.lpad(F.hex(F.bit_xor(F.xxhash64(F.lit(seed), member_col))), 16, "0")
        for seed in (1, 2)
    )
    return materialize(edges.groupBy(owner_col).agg(F.concat(*hash_parts).alias(name)))


def _get_group_members(
    edges: DataFrame, groups: DataFrame, member_col: str
) -> DataFrame:
    """Return each group's members, taken from one representative owner's edges, and its count of ``owners``."""
    owner_col, group_col = groups.columns
    representatives = groups.groupBy(group_col).agg(
        F.min(owner_col).alias(owner_col), F.count("*").alias("owners")
    )
    return salted_join(edges, representatives, [owner_col], "inner", [member_col]).drop(
        owner_col
    )


def follow(seeds: DataFrame, edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return every ``target`` reachable from each ``group``'s seeds at its minimum ``depth``; seeds have depth 1.

    Seeds have a ``group`` column plus every edge column except ``source``, all of which must describe the target.
    The search is breadth-first: each iteration expands and materializes only the frontier, until it is empty.
    """
    hops = edges.withColumnRenamed(source, "via")
    levels = [materialize(seeds.withColumn("depth", F.lit(1)))]
    can_broadcast = fits_broadcast(hops)
    while not levels[-1].isEmpty():
        frontier = levels[-1].select("group", F.col(target).alias("via"))
        neighbours = (
            frontier.join(F.broadcast(hops), "via")
            if can_broadcast
            else many_to_many_join(frontier, hops, "via")
        )
        unvisited = (
            neighbours.drop("via")
            .distinct()
            .join(union_all(*levels), ["group", target], "left_anti")
        )
        levels.append(
            materialize(unvisited.withColumn("depth", F.lit(len(levels) + 1)))
        )
    return union_all(*levels)


def exploded_categories(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Return the component count across all levels, leaf count and maximum depth per top product and category."""
    edges = _with_root_and_leaf_flags(get_categorized_edges(lines, components))
    root_assembly_edges = edges.filter("from_top AND NOT to_leaf")
    root_leaf_edges = edges.filter("from_top AND to_leaf")
    groups = _group_by_member_set(root_assembly_edges, MATERIAL, COMPONENT, "group")
    seeds = _get_group_members(root_assembly_edges, groups, COMPONENT).drop(
        "owners", "from_top"
    )
    descendants = follow(
        seeds, edges.filter("NOT from_top").drop("from_top"), MATERIAL, COMPONENT
    )

    count_keys = ["category", "to_leaf", "depth"]
    shared_counts = salted_join(
        groups,
        descendants.groupBy("group", *count_keys).count(),
        ["group"],
        "inner",
        [MATERIAL],
    )
    # Count a product's direct leaf at depth 1, and cancel its deeper count if an assembly also contains it.
    indirect_depths = descendants.select(
        "group", COMPONENT, F.col("depth").alias("deeper")
    )
    count_deltas = F.expr(
        "inline(array(named_struct('depth', 1, 'count', 1), named_struct('depth', deeper, 'count', -1)))"
    )
    direct_leaves = salted_join(
        root_leaf_edges, groups, [MATERIAL], "left", [COMPONENT]
    )
    direct_leaves = salted_join(
        materialize(direct_leaves),
        indirect_depths,
        ["group", COMPONENT],
        "left",
        [MATERIAL],
    )
    return (
        union_all(
            shared_counts,
            direct_leaves.select(MATERIAL, "category", "to_leaf", count_deltas).dropna(
                subset="depth"
            ),
        )
        .groupBy(MATERIAL, *count_keys)
        .agg(F.sum("count").alias("count"))
        .filter("count > 0")
        .groupBy(MATERIAL, "category")
        .agg(
            F.sum("count").alias("components"),
            F.sum(F.col("count") * F.col("to_leaf").cast("int")).alias(
                "leaf_components"
            ),
            F.max("depth").alias("max_depth"),
        )
    )


def where_used(lines: DataFrame) -> DataFrame:
    """Count each component's direct parents, ancestors and top products, and flag components that are in a cycle."""
    edges = _with_root_and_leaf_flags(get_material_edges(lines))
    non_root_edges, root_usage, root_assembly_edges, assembly_edges = (
        edges.filter(condition).select(MATERIAL, COMPONENT)
        for condition in (
            "NOT from_top",
            "from_top",
            "from_top AND NOT to_leaf",
            "NOT from_top AND NOT to_leaf",
        )
    )
    groups = _group_by_member_set(non_root_edges, COMPONENT, MATERIAL, "group")
    root_families = _group_by_member_set(
        root_assembly_edges, MATERIAL, COMPONENT, "family"
    )
    ancestors = follow(
        _get_group_members(non_root_edges, groups, MATERIAL).drop("owners"),
        assembly_edges,
        COMPONENT,
        MATERIAL,
    )
    ancestors = ancestors.select("group", F.col(MATERIAL).alias(COMPONENT))
    family_assemblies = materialize(
        _get_group_members(root_assembly_edges, root_families, COMPONENT)
    )
    ancestor_families = materialize(
        many_to_many_join(ancestors, family_assemblies, COMPONENT)
        .drop(COMPONENT)
        .distinct()
    )

    count_exprs = F.count(COMPONENT).alias("assemblies"), F.sum("owners").alias("tops")
    group_counts = (
        union_all(ancestors, ancestor_families).groupBy("group").agg(*count_exprs)
    )
    component_counts = salted_join(
        groups, group_counts, ["group"], "inner", [COMPONENT]
    )
    # Count a top product that uses a component directly only if it is not already counted through an assembly.
    root_usage = (
        salted_join(root_usage, root_families, [MATERIAL], "left", [COMPONENT])
        .groupBy(COMPONENT, "family")
        .count()
    )
    root_usage = materialize(
        salted_join(root_usage, groups, [COMPONENT], "left", ["family"])
    )
    direct_only = salted_join(
        root_usage, ancestor_families, ["group", "family"], "left", [COMPONENT]
    ).filter(F.isnull("owners"))
    partial_counts = union_all(
        edges.select(COMPONENT, F.lit(1).alias("links")),
        component_counts,
        direct_only.select(COMPONENT, F.col("count").alias("tops")),
        groups.join(ancestors, ["group", COMPONENT]).select(
            COMPONENT, F.lit(1).alias("loops")
        ),
    )
    totals = {
        name: F.coalesce(F.sum(name), F.lit(0))
        for name in ("links", "assemblies", "tops", "loops")
    }
    return partial_counts.groupBy(COMPONENT).agg(
        totals["links"].alias("direct_users"),
        (totals["assemblies"] + totals["tops"]).alias("all_users"),
        totals["tops"].alias("top_products"),
        (totals["loops"] > 0).alias("in_loop"),
    )
