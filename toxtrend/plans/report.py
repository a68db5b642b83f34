"""Every table and figure dataset of the study report, from one saved clean table.

The clean table is computed and saved once, partitioned by year; each report
dataset is then a small aggregation over the saved table, whose scans read
only the columns they need (and only the two endpoint years for the interval
table).  Each dataset is written to its own folder, and the job returns all of
them in one long listing: dataset name, row position and the row as JSON.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toxtrend.plans import prevalence as P
from toxtrend.plans import trend as T
from toxtrend.sources.files import NA_TEXT
from toxtrend.study import STUDY, StudyConfig

# Report datasets in report order: name and how it is computed from the clean table.
REPORT_DATASETS: tuple[tuple[str, Callable[[DataFrame, StudyConfig], DataFrame]], ...] = (
    ("prevalence_by_sex_period", P.prevalence_by_sex_period_wide),
    ("prevalence_by_drug_year_age", P.prevalence_by_drug_year_age),
    ("any_drug_by_year_age", P.any_drug_by_year_age),
    ("prevalence_by_year_drug", P.prevalence_by_year_drug),
    ("cannabinoid_by_year_age", P.cannabinoid_by_year_age),
    ("endpoint_ci_table", P.endpoint_ci_table),
    ("trend_ca_table", T.trend_ca_table),
    ("trend_logistic_table", T.trend_logistic_table),
)


# The same with the crosstab by sex and period in long form, as it is published.
PUBLISHED_DATASETS = (("prevalence_by_sex_period_long", P.prevalence_by_sex_period_long), *REPORT_DATASETS[1:])


def numbered(rows: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    """``rows`` with ``row_no``, their position from 0: by each column in turn, labels in level order, missing last."""
    levels = {"drug_type": cfg.drug_types, "drug": cfg.trend_labels, "agecat": cfg.age_labels, "sex": [label for _, label in cfg.sex_labels]}
    keys = []
    for name in rows.columns:
        column = F.col(f"`{name}`")
        if name in levels:
            place = F.array_position(F.array(*map(F.lit, levels[name])), column)
            keys.append(F.when(place > 0, place).asc_nulls_last())
        keys.append(column.asc_nulls_last())
    return rows.withColumn("row_no", F.row_number().over(Window.orderBy(*keys)).cast("long") - 1)


def write_report(spark: SparkSession, clean: DataFrame, out_dir: str,
                 cfg: StudyConfig = STUDY) -> DataFrame:
    """Write each report dataset under ``out_dir`` and return them all as (dataset, row_no, row)."""
    listings = []
    for name, build in REPORT_DATASETS:
        path = f"{out_dir}/{name}"
        numbered(build(clean, cfg), cfg).write.mode("overwrite").parquet(path)
        saved = spark.read.parquet(path)
        listings.append(saved.select(
            F.lit(name).alias("dataset"),
            "row_no",
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in saved.columns if c != "row_no"]), {"ignoreNullFields": "false"}).alias("row")))
    out = listings[0]
    for part in listings[1:]:
        out = out.unionByName(part)
    return out


def publish_csv(spark: SparkSession, clean: DataFrame, out_dir: str, cfg: StudyConfig = STUDY) -> DataFrame:
    """Write each published dataset as one CSV file in reading order, missing values as NA; return what the files say.

    One row per dataset, row (``row_no`` from 1, the place in the file) and column, with its value in
    ``text`` or ``number``.  A dataset has a row per label, group and year at most, so it fits in one file.
    """
    published = None
    for name, build in PUBLISHED_DATASETS:
        rows, path = build(clean, cfg), f"{out_dir}/{name}"
        ordered = numbered(rows, cfg).coalesce(1).sortWithinPartitions("row_no").drop("row_no")
        ordered.write.option("header", True).option("nullValue", NA_TEXT).csv(path)
        # The ids of a single file's rows count up from 0 in file order.
        saved = (spark.read.schema(rows.schema).option("header", True).option("nullValue", NA_TEXT).csv(path)
                 .withColumn("row_no", (F.monotonically_increasing_id() + 1).cast("int")))
        value = lambda field, kind: f"CAST({f'`{field.name}`' if (field.dataType.typeName() == 'string') == (kind == 'string') else 'NULL'} AS {kind})"
        cells = ", ".join(f"named_struct('column_name', '{f.name}', 'text', {value(f, 'string')}, 'number', {value(f, 'double')})" for f in rows.schema)
        listed = saved.selectExpr(f"'{name}' AS dataset", "row_no", f"inline(array({cells}))")
        published = listed if published is None else published.unionByName(listed)
    return published
