"""Resolves ERP material numbers for finished products and profiles their direct components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.functions.labels import ROUTED_CATEGORIES
from packlens.functions.text import lookup_key
from packlens.operators.rows import named
from packlens.operators.skew import salted_join
from packlens.operators.structure import get_categorized_edges
from packlens.schemas import MATERIAL
from packlens.sources.scratch import materialize

ERP_NUMBER = "erp_material_number"


def with_erp_material_number(products: DataFrame) -> DataFrame:
    """Add the material number used by each product's source system, with no fallback to other columns if null."""
    source_system = lookup_key("source_system")
    material_number = (
        F.when(source_system.isin("IMS", "BOTH"), F.col("new_match_matl_num"))
        .when(source_system == "EMS", F.col(MATERIAL))
        .otherwise(F.col("erp_part_num"))
    )
    return products.withColumn(ERP_NUMBER, material_number)


def category_profile(
    products: DataFrame, lines: DataFrame, components: DataFrame
) -> DataFrame:
    """Count each product's distinct direct components by category."""
    category = F.col("category")
    aggregations = {
        "components": F.count("*"),
        **{name.lower(): F.count_if(category == name) for name in ROUTED_CATEGORIES},
        "other_labelled": F.count_if(~category.isin(*ROUTED_CATEGORIES)),
        "unlabelled": F.count_if(category.isNull()),
    }
    per_material = (
        get_categorized_edges(lines, components)
        .groupBy(F.col(MATERIAL).alias(ERP_NUMBER))
        .agg(*named(aggregations))
    )
    product_keys = materialize(
        with_erp_material_number(products).select("product_id", ERP_NUMBER).distinct()
    )
    joined = salted_join(
        product_keys, per_material, [ERP_NUMBER], "left", ["product_id"]
    )
    return joined.select("product_id", ERP_NUMBER, *aggregations).fillna(
        0, list(aggregations)
    )
