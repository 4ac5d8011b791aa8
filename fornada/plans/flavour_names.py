"""Flavours as staff type them: misspelt names, and names that contradict the add-on id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fornada.operators.joins import broadcast_if_bounded
from fornada.operators.lookups import flavour
from fornada.operators.spelling import nearest_spelling
from fornada.plans.menu import plain_name
from fornada.sources import schemas
from fornada.sources.tables import Tables

#: Tables whose lines carry a flavour's name.
LINE_TABLES = ("order_addons", "typed_addons")


def _lines(tables: Tables) -> DataFrame:
    """Add-on lines of platform and phone orders, with their table's name."""
    layout = schemas.with_source(schemas.ORDER_ADDONS)
    return reduce(DataFrame.unionByName, [tables.read(t, layout).withColumn("source", F.lit(t)) for t in LINE_TABLES])


def _spellings(flavours: DataFrame) -> DataFrame:
    """(spelling, id): every name that a flavour has in the lookup."""
    return flavours.select(plain_name("nome").alias("spelling"), F.col("id_interno").alias("id")).filter("spelling <> ''").distinct()


def misspelt_flavours(lines: DataFrame, flavours: DataFrame, max_edits: int = 2) -> DataFrame:
    """Names that no flavour has, with the number of their lines and the flavour they most likely mean."""
    known = _spellings(flavours)
    named = lines.groupBy(plain_name("complement_name").alias("name")).agg(F.count(F.lit(1)).alias("lines")).filter("name <> ''")
    unknown = named.join(broadcast_if_bounded(known.select(F.col("spelling").alias("name")).distinct()), "name", "left_anti")
    nearest = nearest_spelling(unknown.select("name"), known, max_edits)
    return unknown.join(nearest, "name", "left").select("name", "lines", F.col("id").alias("id_sabor"), "distance")


def flavour_mapping_audit(lines: DataFrame, flavours: DataFrame, dims) -> DataFrame:
    """Lines whose typed name belongs to another flavour than their add-on id."""
    owners = _spellings(flavours).groupBy("spelling").agg(F.collect_set("id").alias("owners"))
    mapped = flavour(lines, dims).filter(F.col("id_sabor").isNotNull()).withColumn("spelling", plain_name("complement_name"))
    wrong = mapped.join(broadcast_if_bounded(owners), "spelling").filter(~F.array_contains("owners", F.col("id_sabor")))
    return wrong.select(
        "source", "export_file", "line_no", "order_id", "complement_id", "complement_name", "id_sabor", F.array_min("owners").alias("named_sabor")
    )


def misspelt_flavours_job(spark, tables_dir: str) -> DataFrame:
    """The flavour that each misspelt add-on name means."""
    tables = Tables(spark, tables_dir)
    return misspelt_flavours(_lines(tables), tables.lookup("flavours"))


def flavour_mapping_audit_job(spark, tables_dir: str) -> DataFrame:
    """Add-on lines whose typed name contradicts their add-on id."""
    tables = Tables(spark, tables_dir)
    return flavour_mapping_audit(_lines(tables), tables.lookup("flavours"), tables.dims)


# Lines whose name belongs to flavours other than the one their add-on id maps to.
FLAVOUR_MAPPING_AUDIT_SQL = """
WITH l AS (SELECT 'order_addons' AS source, * FROM order_addons UNION ALL SELECT 'typed_addons', * FROM typed_addons),
f AS (SELECT id, arg_min(id_interno, line_no) AS id_sabor FROM flavours GROUP BY 1),
n AS (SELECT DISTINCT lower(trim(regexp_replace(nome, ' +', ' ', 'g'))) AS name, id_interno FROM flavours WHERE trim(nome) <> '')
SELECT source, export_file, line_no, order_id, complement_id, complement_name, id_sabor, min(id_interno) AS named_sabor
FROM l JOIN f ON f.id = nullif(complement_id, 0) JOIN n ON n.name = lower(trim(regexp_replace(complement_name, ' +', ' ', 'g')))
GROUP BY ALL HAVING NOT bool_or(id_interno = id_sabor)
"""
