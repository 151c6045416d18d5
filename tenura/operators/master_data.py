"""Customer master data: one record per customer, with standardized spellings and conflicts resolved by majority vote."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenura.functions.rows import count_copies, sum_columns, union_all
from tenura.operators.coverage import drop_null_customer_ids
from tenura.sources.schemas import CATEGORY, COUNTRY
from tenura.sources.scratch import prepare_lookup_table, materialize

# Strings treated as missing values after case folding.
MISSING_VALUE_MARKERS = ("", "unknown", "null")

# Maps each source column to its value column and conflict flag in the master record.
_FIELDS = {
    COUNTRY: (COUNTRY, "country_conflict"),
    CATEGORY: ("category", "category_conflict"),
}


def build_standard_spellings(customers: DataFrame, acq_orders: DataFrame) -> DataFrame:
    """Return the row count (``copies``) and ``standard`` spelling for each ``field`` and ``raw_text``.

    Values match if they are equal after trimming, Unicode NFC normalization and full case folding. The standard
    spelling is the most frequent variant, or null for missing value markers. Spark supports neither NFC normalization
    nor full case folding, so both run in a Python UDF, once per distinct value.
    """
    value_counts = count_copies(
        _unpivot_text_fields(customers, acq_orders), ["field", "raw_text"]
    )
    normalized = value_counts.withColumn("form", _normalize_unicode(F.trim("raw_text")))
    normalized = materialize(normalized.select(*value_counts.columns, "form.*"))
    standard_spellings = (
        normalized.where(~F.col("folded").isin(*MISSING_VALUE_MARKERS))
        .groupBy("field", "folded", "composed")
        .agg(*sum_columns(["copies"]))
        .groupBy("field", "folded")
        .agg(_most_frequent("composed").alias("standard"))
    )
    return normalized.join(standard_spellings, ["field", "folded"], "left").select(
        *value_counts.columns, "standard"
    )


def customer_master(
    customers: DataFrame,
    acq_orders: DataFrame,
    activity: DataFrame,
    spellings: DataFrame,
) -> DataFrame:
    """Return every known customer ID with its most frequent standardized country and category, plus conflict flags.

    Standard spellings are joined on a hash key, and only to rows that need correcting, so the most common country
    does not become a hot key.
    """
    digest = F.unhex(F.sha2(F.concat("field", "raw_text"), 256)).alias("digest")
    corrections = spellings.where("NOT standard <=> raw_text").select(
        digest, "standard"
    )
    raw_values = drop_null_customer_ids(
        _unpivot_text_fields(customers, acq_orders)
    ).select("*", digest)
    flagged = raw_values.join(
        prepare_lookup_table(corrections.selectExpr("digest", "true AS is_respelt")),
        "digest",
        "left",
    )
    standardized = union_all(
        [
            flagged.where("is_respelt IS NULL").withColumnRenamed(
                "raw_text", "standard"
            ),
            flagged.where("is_respelt").join(corrections.dropna(), "digest"),
        ]
    )
    resolved = (
        count_copies(standardized, ["customer_id", "field", "standard"])
        .groupBy("customer_id", "field")
        .agg(
            _most_frequent("standard").alias("standard"),
            F.expr("count(*) > 1 AS is_disputed"),
        )
    )
    values = (
        F.expr(f"max(if(field = '{field}', standard, NULL)) AS {name}")
        for field, (name, _) in _FIELDS.items()
    )
    conflicts = (
        F.expr(f"any(field <=> '{field}' AND is_disputed) AS {flag}")
        for field, (_, flag) in _FIELDS.items()
    )
    ids = union_all(
        drop_null_customer_ids(df).select("customer_id")
        for df in (customers, acq_orders, activity)
    ).distinct()
    return union_all([resolved, ids]).groupBy("customer_id").agg(*values, *conflicts)


def find_rows_without_id(customers: DataFrame, acq_orders: DataFrame) -> DataFrame:
    """Return customer and order rows with a null customer ID, tagged with their source ``table_name``."""
    tables = {"customers": customers, "acq_orders": acq_orders}
    tagged = union_all(
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    return tagged.where("customer_id IS NULL")


def _unpivot_text_fields(customers: DataFrame, acq_orders: DataFrame) -> DataFrame:
    return union_all(
        df.dropna(subset=[field]).selectExpr(
            "customer_id", f"'{field}' AS field", f"{field} AS raw_text"
        )
        for field, df in zip(_FIELDS, (customers, acq_orders))
    )


def _most_frequent(column: str) -> Column:
    """Return an aggregate that picks the value with the most ``copies``, breaking ties by ascending code point."""
    return F.min(F.struct(-F.col("copies"), column))[column]


def _normalize_unicode(text: Column) -> Column:
    def normalize_batch(batch: pa.Array) -> pa.Array:
        nfc_values = [
            unicodedata.normalize("NFC", value) for value in batch.to_pylist()
        ]
        columns = (
            pa.array(values, pa.string())
            for values in (nfc_values, map(str.casefold, nfc_values))
        )
        return pa.StructArray.from_arrays(list(columns), ["composed", "folded"])

    return F.arrow_udf(normalize_batch, "struct<composed: string, folded: string>")(
        text
    )
