"""The user-level CSV: the modelling table in a fixed 16-column layout, and back.

Written with a header per file and no index column; NULL is an empty field.
Text is written and read without trimming, so padded values survive the round
trip. Reading always uses the declared schema, never inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incrementum.plans.cohorts import PSM_DATASET_CTE
from incrementum.sources.schemas import PSM_DATASET, USER_CSV

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def to_user_csv_layout(psm: DataFrame) -> DataFrame:
    """The modelling table renamed and ordered as the CSV layout (email flag as 1/0)."""
    renamed = {"frequency": F.col("total_impressions"), "spend_eur": F.col("total_spend_eur")}
    cols = []
    for f in USER_CSV.fields:
        if f.name in renamed:
            cols.append(renamed[f.name].cast(f.dataType).alias(f.name))
        elif f.name == "email_subscriber":
            cols.append(F.col("email_subscriber").cast("int").alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return psm.select(*cols)


def write_user_csv(psm: DataFrame, path: str) -> None:
    """Write the modelling table as user-level CSV files under `path`, a folder that must not exist yet."""
    to_user_csv_layout(psm).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_user_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read user-level CSV files with the declared 16-column schema."""
    return spark.read.schema(USER_CSV).options(**CSV_OPTIONS).csv(path)


def user_csv_to_model_table(csv_rows: DataFrame) -> DataFrame:
    """Back to the modelling table's names and types: frequency and spend renamed, 1/0 to boolean."""
    back = {"total_impressions": F.col("frequency"), "total_spend_eur": F.col("spend_eur")}
    cols = []
    for f in PSM_DATASET.fields:
        if f.name in back:
            cols.append(back[f.name].cast(f.dataType).alias(f.name))
        elif f.name == "email_subscriber":
            cols.append((F.col("email_subscriber") != 0).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return csv_rows.select(*cols)


# Reference SQL -----------------------------------------------------------------
# Plain SQL over tables named like the inputs, default window; the tests run it
# on DuckDB and compare rows with the round trip above.
EXPORT_USER_CSV_SQL = f"""WITH {PSM_DATASET_CTE.strip()}
SELECT user_id, treatment, channel, audience_type, country, age_group, device_type,
       CAST(email_subscriber AS INTEGER) AS email_subscriber, n_prior_purchases, n_organic_sessions_30d,
       days_since_last_visit, loyalty_tier, category_affinity, total_impressions AS frequency,
       total_spend_eur AS spend_eur, converted
FROM psm"""

IMPORT_USER_CSV_SQL = f"WITH {PSM_DATASET_CTE.strip()}\nSELECT * FROM psm"
