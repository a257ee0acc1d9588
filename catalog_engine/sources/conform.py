"""Declared types, defaults, not-null and length limits of the catalog tables.

Rows that break a rule are not dropped silently: they go to a rejects table
with the table name, the row key and the first failed check.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catalog_engine.session import run_dir
from catalog_engine.sources.tables import SCHEMAS, Catalog

# Per table: the key column, columns that must be present, text length limits
# (characters) and boolean defaults.
RULES = {
    "courses": {
        "key": "id",
        "not_null": ["title", "description", "units", "level"],
        "max_length": {"title": 256, "description": 2560, "level": 256},
        "defaults": {"fall": False, "spring": False, "summer": False},
    },
    "course_codes": {
        "key": "course_code_id",
        "not_null": ["id", "course_code_id", "full_code", "code1", "code2"],
        "max_length": {"full_code": 256, "code1": 256, "code2": 256},
        "defaults": {},
    },
    "prereqs": {
        "key": "id",
        "not_null": ["id", "prereq"],
        "max_length": {"prereq": 2560},
        "defaults": {"flag": False},
    },
}


def failed_check(rule: dict) -> Column:
    null = F.lit(False)
    for c in rule["not_null"]:
        null = null | F.col(c).isNull()
    too_long = F.lit(False)
    for c, n in rule["max_length"].items():
        too_long = too_long | (F.length(c) > n)
    return F.when(null, "null").when(too_long, "length")


def conform(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows with declared types and defaults, rejected rows with reasons). A value that
    does not fit its declared type counts as missing."""
    rule = RULES[name]
    declared = StructType.fromDDL(SCHEMAS[name])
    typed = df.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in declared))
    judged = typed.withColumn("_reason", failed_check(rule))
    valid = judged.where(F.col("_reason").isNull()).drop("_reason")
    for c, default in rule["defaults"].items():
        valid = valid.withColumn(c, F.coalesce(F.col(c), F.lit(default)))
    rejects = judged.where(F.col("_reason").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col(rule["key"]).alias("row_key"), F.col("_reason").alias("reason")
    )
    return valid, rejects


def conform_catalog(catalog: Catalog) -> tuple[Catalog, DataFrame]:
    parts = {name: conform(getattr(catalog, name), name) for name in RULES}
    rejects = parts["courses"][1].unionByName(parts["course_codes"][1]).unionByName(parts["prereqs"][1])
    return Catalog(parts["courses"][0], parts["course_codes"][0], parts["prereqs"][0]), rejects


def run_conform_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the catalog tables that break a not-null or length rule, with the failed check."""
    valid, rejects = conform_catalog(Catalog.read(spark, folder))
    out = run_dir(spark, "conform-tables")
    valid.write(os.path.join(out, "valid"))
    rejects.write.parquet(os.path.join(out, "rejects"))
    return spark.read.parquet(os.path.join(out, "rejects"))


CONFORM_TABLES_SQL = """
SELECT 'courses' AS table_name, id AS row_key,
  CASE WHEN title IS NULL OR description IS NULL OR units IS NULL OR level IS NULL THEN 'null'
       ELSE 'length' END AS reason
FROM courses
WHERE title IS NULL OR description IS NULL OR units IS NULL OR level IS NULL
   OR length(title) > 256 OR length(description) > 2560 OR length(level) > 256
UNION ALL
SELECT 'course_codes', course_code_id,
  CASE WHEN id IS NULL OR course_code_id IS NULL OR full_code IS NULL OR code1 IS NULL OR code2 IS NULL
       THEN 'null' ELSE 'length' END
FROM course_codes
WHERE id IS NULL OR course_code_id IS NULL OR full_code IS NULL OR code1 IS NULL OR code2 IS NULL
   OR length(full_code) > 256 OR length(code1) > 256 OR length(code2) > 256
UNION ALL
SELECT 'prereqs', id, CASE WHEN id IS NULL OR prereq IS NULL THEN 'null' ELSE 'length' END
FROM prereqs WHERE id IS NULL OR prereq IS NULL OR length(prereq) > 2560
"""
