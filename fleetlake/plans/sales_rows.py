"""Row-level queries that select, filter and clean the sales data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    get,
    inline,
    isnan,
    lit,
    lower,
    posexplode,
    split,
    struct,
    upper,
)

from fleetlake.analytics.sales import with_filled_weight, with_numeric_weight
from fleetlake.functions.labels import first_match, replace_sequentially, title_case
from fleetlake.operators.tabular import (
    apply_arrow_udf,
    union_with_label,
    tag_rows,
    with_inline_lookup,
)
from fleetlake.sources.tables import RETAIL_COLUMNS, read_table

# Short codes for the fat content labels.
FAT_ABBREVIATIONS = (("Regular", "Reg"), ("Low Fat", "LF"))
FAT_CODES = (("Low Fat", "LF"), ("LF", "LF"), ("Regular", "Reg"), ("Reg", "Reg"))

TYPED_WEIGHT_CTE = """
weighed AS (SELECT * REPLACE (try_cast(item_weight AS DOUBLE) AS item_weight) FROM outlet_sales)"""


def reshape_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename sales columns, adding a constant flag and weight multiplied by price."""
    return with_numeric_weight(read_table(spark, data_dir, "outlet_sales")).select(
        "line_id",
        col("item_identifier").alias("item_id"),
        col("item_weight").alias("item_wt"),
        "item_fat_content",
        "item_mrp",
        lit("new").alias("flag"),
        (col("item_weight") * col("item_mrp")).alias("multiply"),
    )


RESHAPED_SALES_SQL = f"""
WITH {TYPED_WEIGHT_CTE}
SELECT line_id, item_identifier AS item_id, item_weight AS item_wt, item_fat_content, item_mrp,
       'new' AS flag, item_weight * item_mrp AS multiply
FROM weighed
"""


def filter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows matching each of three segments; a row may match more than one."""
    tier = col("outlet_location_type")
    segments = {
        "regular": col("item_fat_content") == "Regular",
        "light_soft_drinks": (col("item_type") == "Soft Drinks")
        & (col("item_weight") < 10),
        "unsized_tier_1_2": col("outlet_size").isNull() & tier.isin("Tier 1", "Tier 2"),
    }
    sales = with_numeric_weight(read_table(spark, data_dir, "outlet_sales"))
    return tag_rows(sales, segments, "segment").select(
        "segment", "line_id", "item_identifier", "item_weight", "outlet_identifier"
    )


SALES_SEGMENTS_SQL = f"""
WITH {TYPED_WEIGHT_CTE}
SELECT segment, line_id, item_identifier, item_weight, outlet_identifier FROM (
    SELECT 'regular' AS segment, * FROM weighed WHERE item_fat_content = 'Regular'
    UNION ALL
    SELECT 'light_soft_drinks', * FROM weighed WHERE item_type = 'Soft Drinks' AND item_weight < 10
    UNION ALL
    SELECT 'unsized_tier_1_2', * FROM weighed
    WHERE outlet_size IS NULL AND outlet_location_type IN ('Tier 1', 'Tier 2')
)
"""


def sql_view_filters(
    spark: SparkSession,
    data_dir: str,
    lightest: float = 9.0,
    heaviest: float = 10.0,
    label: str = "LF",
) -> DataFrame:
    """Run two parameterised SQL queries against a temporary sales view and union the results."""
    sales = with_numeric_weight(read_table(spark, data_dir, "outlet_sales"))
    sales.createOrReplaceTempView("weighed_sales")
    base_query = "SELECT line_id, item_identifier, item_weight, item_fat_content FROM weighed_sales"
    selections = {
        "weight_between": spark.sql(
            f"{base_query} WHERE item_weight BETWEEN :lightest AND :heaviest",
            {"lightest": lightest, "heaviest": heaviest},
        ),
        "fat_lf": spark.sql(
            f"{base_query} WHERE item_fat_content = :label", {"label": label}
        ),
    }
    return union_with_label(selections, "selection")


SALES_SELECTIONS_SQL = f"""
WITH {TYPED_WEIGHT_CTE}
SELECT selection, line_id, item_identifier, item_weight, item_fat_content FROM (
    SELECT 'weight_between' AS selection, * FROM weighed WHERE item_weight BETWEEN 9 AND 10
    UNION ALL
    SELECT 'fat_lf', * FROM weighed WHERE item_fat_content = 'LF'
)
"""


def case_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row as vegetarian or non-vegetarian, and classify vegetarian rows by price."""
    is_meat = col("item_type") == "Meat"
    is_cheap = col("item_mrp") < 100
    cases = [
        (~is_meat & is_cheap, "Veg_Inexpensive"),
        (~is_meat & ~is_cheap, "Veg_Expensive"),
    ]
    return read_table(spark, data_dir, "outlet_sales").select(
        "line_id",
        first_match([(is_meat, "Non-Veg")], default="Veg").alias("veg_flag"),
        first_match(cases, default="Non_Veg").alias("veg_exp_flag"),
    )


DIET_LABELS_SQL = """
SELECT line_id, if(item_type = 'Meat', 'Non-Veg', 'Veg') AS veg_flag,
       CASE WHEN item_type IS NULL OR item_type = 'Meat' OR item_mrp IS NULL THEN 'Non_Veg'
            WHEN item_mrp < 100 THEN 'Veg_Inexpensive' ELSE 'Veg_Expensive' END AS veg_exp_flag
FROM outlet_sales
"""


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows kept by each ``dropna`` rule: all, any and an ``outlet_size`` subset."""
    sales = read_table(spark, data_dir, "outlet_sales")
    # Treat NaN as missing, like dropna. Calling dropna per rule would scan the table three times.
    non_null_flags = (
        col(name).isNotNull() & ~(isnan(name) if dtype == "double" else lit(False))
        for name, dtype in sales.select(*RETAIL_COLUMNS).dtypes
    )
    non_null_count = sum(flag.cast("int") for flag in non_null_flags)
    rules = {
        "all": non_null_count > 0,
        "any": non_null_count == len(RETAIL_COLUMNS),
        "subset": col("outlet_size").isNotNull(),
    }
    retained_rows = tag_rows(sales, rules, "drop_rule")
    return retained_rows.select(
        "drop_rule", "line_id", "item_identifier", "outlet_size"
    )


COMPLETE_ROWS_SQL = f"""
WITH counted AS (
    SELECT *, {" + ".join(f"({name} IS NOT NULL)::INT" for name in RETAIL_COLUMNS)} AS filled
    FROM (
        SELECT * REPLACE (
            if(NOT isnan(item_visibility), 1, NULL) AS item_visibility,
            if(NOT isnan(item_mrp), 1, NULL) AS item_mrp,
            if(NOT isnan(item_outlet_sales), 1, NULL) AS item_outlet_sales
        ) FROM outlet_sales
    )
)
SELECT drop_rule, line_id, item_identifier, outlet_size FROM (
    SELECT 'all' AS drop_rule, * FROM counted WHERE filled > 0
    UNION ALL SELECT 'any', * FROM counted WHERE filled = 12
    UNION ALL SELECT 'subset', * FROM counted WHERE outlet_size IS NOT NULL
)
"""


def fill_null_text(
    spark: SparkSession, data_dir: str, placeholder: str = "NotAvailable"
) -> DataFrame:
    """Return each row twice: with all null strings filled, and with only ``outlet_size`` filled."""
    sales = read_table(spark, data_dir, "outlet_sales")

    def pack_row(rule: str) -> Column:
        return struct(lit(rule).alias("fill_rule"), *sales.columns)

    size_filled = sales.fillna(placeholder, "outlet_size").withColumn(
        "partly", pack_row("subset")
    )
    return size_filled.fillna(placeholder).select(
        inline(array(pack_row("all"), "partly"))
    )


FILLED_TEXT_SQL = """
SELECT 'all' AS fill_rule, * REPLACE (
    coalesce(item_identifier, 'NotAvailable') AS item_identifier,
    coalesce(item_weight, 'NotAvailable') AS item_weight,
    coalesce(item_fat_content, 'NotAvailable') AS item_fat_content,
    coalesce(item_type, 'NotAvailable') AS item_type,
    coalesce(outlet_identifier, 'NotAvailable') AS outlet_identifier,
    coalesce(outlet_size, 'NotAvailable') AS outlet_size,
    coalesce(outlet_location_type, 'NotAvailable') AS outlet_location_type,
    coalesce(outlet_type, 'NotAvailable') AS outlet_type
) FROM outlet_sales
UNION ALL
SELECT 'subset', * REPLACE (coalesce(outlet_size, 'NotAvailable') AS outlet_size) FROM outlet_sales
"""


def impute_item_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weights with the item's mean, falling back to the item type's mean."""
    sales = with_filled_weight(read_table(spark, data_dir, "outlet_sales"))
    return sales.select("line_id", "filled_weight", "weight_source")


IMPUTED_WEIGHTS_SQL = f"""
WITH {TYPED_WEIGHT_CTE}, means AS (
    SELECT line_id, own,
           if(item_identifier IS NULL, NULL, avg(own) OVER (PARTITION BY item_identifier)) AS item,
           if(item_type IS NULL, NULL, avg(own) OVER (PARTITION BY item_type)) AS kind
    FROM (SELECT *, if(isfinite(item_weight), item_weight, NULL) AS own FROM weighed)
)
SELECT line_id, coalesce(own, item, kind) AS filled_weight,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN item IS NOT NULL THEN 'item'
            WHEN kind IS NOT NULL THEN 'type' ELSE 'none' END AS weight_source
FROM means
"""


def normalise_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abbreviate fat content labels and convert the item type to title, lower and upper case."""
    return read_table(spark, data_dir, "outlet_sales").select(
        "line_id",
        replace_sequentially(col("item_fat_content"), FAT_ABBREVIATIONS).alias(
            "fat_label"
        ),
        title_case(col("item_type")).alias("type_title"),
        lower("item_type").alias("type_lower"),
        upper("item_type").alias("type_upper"),
    )


NORMALISED_LABELS_SQL = """
SELECT line_id, item_fat_content.replace('Regular', 'Reg').replace('Low Fat', 'LF') AS fat_label,
       array_to_string([
           upper(word[1]).replace('ẞ', 'Ss') || word[2:] FOR word IN split(lower(item_type), ' ')
       ], ' ') AS type_title,
       lower(item_type) AS type_lower, upper(replace(item_type, 'ß', 'ss')) AS type_upper
FROM outlet_sales
"""


def inline_lookup_labels(
    spark: SparkSession, data_dir: str, codes: Sequence[tuple[str, str]] = FAT_CODES
) -> DataFrame:
    """Look up each row's fat content code in a list of ``(label, code)`` pairs."""
    labels = read_table(spark, data_dir, "outlet_sales").select(
        "line_id", "item_fat_content"
    )
    return with_inline_lookup(
        labels, "item_fat_content", codes, "label string, fat_code string"
    )


FAT_CODES_SQL = """
SELECT line_id, item_fat_content,
       CASE WHEN item_fat_content IN ('Low Fat', 'LF') THEN 'LF'
            WHEN item_fat_content IN ('Regular', 'Reg') THEN 'Reg' END AS fat_code
FROM outlet_sales
"""


def split_outlet_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the outlet type into words, extract the second and flag whether any is ``Type1``."""
    words = split("outlet_type", " ")
    return read_table(spark, data_dir, "outlet_sales").select(
        "line_id",
        words.alias("words"),
        get(words, 1).alias("second_word"),
        array_contains(words, "Type1").alias("type1_flag"),
    )


OUTLET_TYPE_WORDS_SQL = """
SELECT line_id, split(outlet_type, ' ') AS words, words[2] AS second_word,
       list_contains(words, 'Type1') AS type1_flag
FROM outlet_sales
"""


def array_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each sales row's outlet type into one row per word."""
    words = posexplode(split("outlet_type", " ")).alias("word_index", "word")
    return read_table(spark, data_dir, "outlet_sales").select("line_id", words)


OUTLET_WORD_ROWS_SQL = """
SELECT line_id, (generate_subscripts(split(outlet_type, ' '), 1) - 1)::INT AS word_index,
       unnest(split(outlet_type, ' ')) AS word
FROM outlet_sales
"""


def udf_scalar(
    spark: SparkSession,
    data_dir: str,
    rule: Callable[[float], float] = lambda price: price * price,
) -> DataFrame:
    """Apply ``rule`` to each list price as a Python UDF (by default, squaring the price)."""
    return read_table(spark, data_dir, "outlet_sales").select(
        "line_id",
        "item_mrp",
        apply_arrow_udf(rule, col("item_mrp")).alias("mrp_squared"),
    )


SQUARED_PRICES_SQL = """
SELECT line_id, item_mrp, item_mrp * item_mrp AS mrp_squared FROM outlet_sales
"""
