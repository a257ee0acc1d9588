"""The stored catalog tables and their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from catalog_engine.sources import storage

# Declared column types of the catalog tables (DDL-level; ids are BIGINT).
SCHEMAS = {
    "categories": "ord INT, long_s STRING, short STRING, alt STRING",
    "courses": (
        "id BIGINT, title STRING, description STRING, units INT, level STRING, "
        "fall BOOLEAN, spring BOOLEAN, summer BOOLEAN, grading STRING, final STRING, "
        "division STRING"
    ),
    "course_codes": (
        "course_code_id BIGINT, id BIGINT, full_code STRING, code1 STRING, code2 STRING"
    ),
    "prereqs": "id BIGINT, prereq STRING, flag BOOLEAN",
    "verdicts": (
        "verdict_id BIGINT, id BIGINT, approved BOOLEAN, reviewed_at TIMESTAMP, "
        "reviewer STRING"
    ),
    "transcripts": (
        "student_id BIGINT, dept STRING, code2 STRING, term STRING, in_progress BOOLEAN, "
        "grade STRING, recorded_at TIMESTAMP"
    ),
    "eligibility_requests": (
        "request_id BIGINT, student_id BIGINT, course_id BIGINT, requested_at TIMESTAMP"
    ),
    "catalog_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP, html STRING",
}


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: ``name.parquet`` (a file or
    a folder of parts) when present, else ``name/``."""
    single = os.path.join(folder, f"{name}.parquet")
    if storage.exists(spark, single):
        return single
    return os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; the declared schema is not forced on the file."""
    return spark.read.parquet(table_path(spark, folder, name))


@dataclass(frozen=True)
class Catalog:
    """The three course tables that change together."""

    courses: DataFrame
    course_codes: DataFrame
    prereqs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Catalog":
        return cls(
            read_table(spark, folder, "courses"),
            read_table(spark, folder, "course_codes"),
            read_table(spark, folder, "prereqs"),
        )

    def write(self, folder: str) -> None:
        """Write all three tables under ``folder``; callers switch to the
        folder only after this returns, so readers never see a partial set."""
        self.courses.write.mode("overwrite").parquet(os.path.join(folder, "courses"))
        self.course_codes.write.mode("overwrite").parquet(
            os.path.join(folder, "course_codes")
        )
        self.prereqs.write.mode("overwrite").parquet(os.path.join(folder, "prereqs"))
