"""Derive load order, transitive dependencies and cutover groups from foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators import graph
from lakeferry.runtime.joins import Lookup
from lakeferry.sources.catalog import Catalog


def assign_load_waves(catalog: Catalog) -> DataFrame:
    """Assign each table a ``wave`` so that it loads after all the tables it references.

    Tables with circular dependencies form a group and load together. Disabled foreign
    keys don't constrain the order.
    """
    edges = _build_dependency_edges(
        catalog, catalog.foreign_keys.filter("NOT is_disabled")
    )
    component_lookup = Lookup(graph.strongly_connected_components(edges), ["node"])
    depths = graph.longest_paths(graph.contract_components(edges, component_lookup))
    members = _with_component(catalog.objects, component_lookup.facts)
    groups = (
        members.groupBy("group_id")
        .agg(F.expr("count(*) AS group_size"))
        .join(depths.selectExpr("node AS group_id", "length"), "group_id", "left")
        .selectExpr("group_id", "group_size", "int(coalesce(length, 0)) AS wave")
    )
    waves = Lookup(groups, ["group_id"]).join(members)
    return waves.select("object_id", "group_id", "group_size", "wave")


def compute_transitive_closure(
    catalog: Catalog, selected_objects: DataFrame
) -> DataFrame:
    """Return ``selected_objects`` and their transitive dependencies.

    ``needed_by`` is the nearest selected object and ``hops`` is the distance from it.
    """
    edges = _build_dependency_edges(catalog, catalog.foreign_keys)
    reachable_nodes = graph.find_nearest_sources(
        edges, selected_objects.selectExpr("object_id AS node")
    )
    dependencies = reachable_nodes.selectExpr(
        "node AS object_id", "hops", "start AS needed_by"
    )
    return catalog.objects.select("object_id", "table_name").join(
        dependencies, "object_id"
    )


def find_independent_groups(catalog: Catalog) -> DataFrame:
    """Group tables by connected component, adding each group's table, schema and row counts."""
    components = graph.connected_components(
        _build_dependency_edges(catalog, catalog.foreign_keys)
    )
    members = _with_component(catalog.objects, components)
    row_counts = catalog.partitions.groupBy("object_id").agg(
        F.expr("sum(row_count) AS stated_rows")
    )
    groups = (
        members.join(row_counts, "object_id", "left")
        .groupBy("group_id")
        .agg(
            F.expr("count(*) AS group_tables"),
            F.expr("count(DISTINCT schema_id) AS group_schemas"),
            F.expr("coalesce(sum(stated_rows), 0) AS group_rows"),
        )
    )
    return (
        Lookup(groups, ["group_id"]).join(members).select("object_id", *groups.columns)
    )


def _build_dependency_edges(catalog: Catalog, foreign_keys: DataFrame) -> DataFrame:
    """Return distinct child-to-parent edges between catalog tables, excluding self-references."""
    edges = foreign_keys.selectExpr(
        "referring_object_id AS tail", "referenced_object_id AS head"
    )
    for endpoint in ("tail", "head"):
        edges = edges.join(
            catalog.objects.selectExpr(f"object_id AS {endpoint}"),
            endpoint,
            "left_semi",
        )
    return graph.simplify_edges(edges)


def _with_component(objects: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = objects.join(
        components.withColumnRenamed("node", "object_id"), "object_id", "left"
    )
    return joined_df.selectExpr("*", "coalesce(component, object_id) AS group_id")
