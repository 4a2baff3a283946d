"""Fire-department call analyses.

One row of ``fire_calls`` is one unit dispatched to a call; a call has several units. Dates
arrive as text: ``CallDate`` and ``WatchDate`` as ``MM/dd/yyyy``, ``AvailableDtTm`` as
``MM/dd/yyyy hh:mm:ss a``. A text counts as dated only when it has exactly that form and is
a real calendar date; anything else is undated, never an error.

Each job has a DataFrame form (``..._of(calls)``) and a form that reads the table from a
dataset folder (``(spark, root)``). ``*_SQL`` constants state the same result in SQL over a
table named ``fire_calls``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.dates import US_DATE, US_DATETIME_12H, DateSpec, with_parsed_dates
from cairn.operators.aggregates import approx_distinct_by, approx_quantiles_by, column_profile
from cairn.operators.features import category_ranks, correlation_matrix
from cairn.operators.relational import conform_to_record, label_from_lookup, top_k
from cairn.sinks.files import write_folder
from cairn.sinks.tables import publish_external_table
from cairn.sinks.workspace import shared_root
from cairn.sources.catalog import read_table as read_catalog_table
from cairn.sources.files import DISTINCT_EMPTY_STRINGS, read_delimited
from cairn.tables import FIRE_CALLS_SCHEMA, read_table

TABLE = "fire_calls"

# Final priority codes and their names, the default lookup for priority labels.
DEFAULT_PRIORITY_NAMES = ((2, "Non-Emergency"), (3, "Emergency"))


def calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


CALL_DATE = "_call_date"


def with_call_date(df: DataFrame) -> DataFrame:
    """``df`` with ``_call_date``, the ``CallDate`` timestamp, NULL when undated."""
    return with_parsed_dates(df, [DateSpec("CallDate", US_DATE, CALL_DATE)])


def dated_in_year(df: DataFrame, year: int) -> DataFrame:
    """Rows dated in ``year``, with ``_call_date``. The text test is implied by the parsed
    one; it is pushed into the scan and spares the full parse for rows of other years."""
    candidates = df.where(F.col("CallDate").endswith(f"/{year:04d}"))
    return with_call_date(candidates).where(F.year(CALL_DATE) == year)


# SQL: the call date of a row, NULL when the text is not exactly MM/dd/yyyy or not a real date.
DATED_SQL = (
    "CASE WHEN regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
    "THEN try_strptime(CallDate, '%m/%d/%Y') END"
)


# -- loading and publishing ---------------------------------------------------------------


def ingest_calls(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load delimited call records with a header under the declared 28-column schema and
    publish them as a Parquet folder, replacing earlier output; returns the published rows.

    Cells that cannot be read as their declared type become NULL and the row is kept; text
    passes unchanged, and empty texts stay distinct from missing ones.
    """
    raw = read_delimited(spark, csv_path, schema=FIRE_CALLS_SCHEMA, header=True, null_value=DISTINCT_EMPTY_STRINGS)
    write_folder(raw, out_path, "parquet")
    return spark.read.parquet(out_path)


def publish_calls_table_of(df: DataFrame, table: str = "fireTable") -> DataFrame:
    """Publish calls as catalog table ``table`` of the current database, stored as Parquet, and
    read it back by name. Its files have a fixed place in the shared folder, so a rerun, also
    one in a new process, replaces them and leaves one copy."""
    spark = df.sparkSession
    publish_external_table(conform_to_record(df, FIRE_CALLS_SCHEMA), table, f"{shared_root(spark)}/cairn/tables/{table}")
    return read_catalog_table(spark, table)


def publish_calls_table(spark: SparkSession, root: str) -> DataFrame:
    return publish_calls_table_of(calls(spark, root))


def curate_calls_of(df: DataFrame, table: str = "fire_calls_curated", quarantine: str = "fire_calls_undated") -> DataFrame:
    """Publish the dated calls as catalog table ``table``, split by ``IncidentYear``, and set the
    undated ones aside, unchanged, in table ``quarantine``; returns the published rows.

    Rows with the same ``RowID`` are copies and count once; a record of which any copy is dated is
    dated. Dates become timestamps as in :func:`with_timestamps_of`; a bad watch or availability
    date is NULL and no reason for quarantine. Both tables have a fixed place in the shared folder
    and are replaced as a whole, so a rerun leaves them as they were.
    """
    spark = df.sparkSession
    place = f"{shared_root(spark)}/cairn/tables"
    dated = with_timestamps_of(df).where("IncidentDate IS NOT NULL").withColumn("IncidentYear", F.year("IncidentDate"))
    publish_external_table(dated.dropDuplicates(["RowID"]), table, f"{place}/{table}", split_by=["IncidentYear"])
    published = read_catalog_table(spark, table)
    undated = with_call_date(df).where(F.col(CALL_DATE).isNull()).drop(CALL_DATE).dropDuplicates(["RowID"])
    undated = undated.join(published.select("RowID"), "RowID", "left_anti").select(df.columns)
    publish_external_table(undated, quarantine, f"{place}/{quarantine}")
    return published


def curate_calls(spark: SparkSession, root: str) -> DataFrame:
    return curate_calls_of(calls(spark, root))


# -- row-level views ----------------------------------------------------------------------


def with_timestamps_of(df: DataFrame) -> DataFrame:
    """Replace the three text date columns by wall-clock timestamps: ``IncidentDate`` and
    ``OnWatchDate`` from ``MM/dd/yyyy``, ``AvailableDtTs`` from ``MM/dd/yyyy hh:mm:ss a``."""
    specs = [
        DateSpec("CallDate", US_DATE, "IncidentDate"),
        DateSpec("WatchDate", US_DATE, "OnWatchDate"),
        DateSpec("AvailableDtTm", US_DATETIME_12H, "AvailableDtTs"),
    ]
    return with_parsed_dates(df, specs, drop_sources=True)


def with_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return with_timestamps_of(calls(spark, root))


TIMESTAMPS_SQL = """
SELECT CallNumber, UnitID, IncidentNumber, CallType, CallFinalDisposition, Address, City, Zipcode,
       Battalion, StationArea, Box, OriginalPriority, Priority, FinalPriority, ALSUnit, CallTypeGroup,
       NumAlarms, UnitType, UnitSequenceInCallDispatch, FirePreventionDistrict, SupervisorDistrict,
       Neighborhood, Location, RowID, Delay,
       CASE WHEN regexp_full_match(CallDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN try_strptime(CallDate, '%m/%d/%Y') END AS IncidentDate,
       CASE WHEN regexp_full_match(WatchDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN try_strptime(WatchDate, '%m/%d/%Y') END AS OnWatchDate,
       CASE WHEN regexp_full_match(AvailableDtTm, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-5][0-9] (AM|PM)')
            THEN try_strptime(AvailableDtTm, '%m/%d/%Y %I:%M:%S %p') END AS AvailableDtTs
FROM fire_calls
"""

# The dated calls, once each, with the year that the published table is split by.
CURATED_CALLS_SQL = f"""
SELECT DISTINCT *, CAST(year(IncidentDate) AS INTEGER) AS IncidentYear FROM ({TIMESTAMPS_SQL}) WHERE IncidentDate IS NOT NULL
"""

# The records that cannot be dated.
UNDATED_CALLS_SQL = f"SELECT DISTINCT * FROM fire_calls WHERE ({DATED_SQL}) IS NULL"


def non_medical_calls_of(df: DataFrame, excluded: str = "Medical Incident") -> DataFrame:
    """Incident number, availability text and type of calls whose type is not ``excluded``
    (exact text). Rows with no call type are left out."""
    return df.where(F.col("CallType") != excluded).select("IncidentNumber", "AvailableDtTm", "CallType")


def non_medical_calls(spark: SparkSession, root: str) -> DataFrame:
    return non_medical_calls_of(calls(spark, root))


NON_MEDICAL_CALLS_SQL = """
SELECT IncidentNumber, AvailableDtTm, CallType FROM fire_calls WHERE CallType <> 'Medical Incident'
"""


def delayed_responses_of(df: DataFrame, minutes: float = 5.0) -> DataFrame:
    """Response delays strictly over ``minutes``, under the column name ``ResponseDelayedinMins``."""
    renamed = df.withColumnRenamed("Delay", "ResponseDelayedinMins").select("ResponseDelayedinMins")
    return renamed.where(F.col("ResponseDelayedinMins") > minutes)


def delayed_responses(spark: SparkSession, root: str) -> DataFrame:
    return delayed_responses_of(calls(spark, root))


DELAYED_RESPONSES_SQL = """
SELECT Delay AS ResponseDelayedinMins FROM fire_calls WHERE Delay > 5
"""


def any_rows_of(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, unchanged: a quick look that reads only as much input as it needs."""
    return df.limit(n)


def any_rows(spark: SparkSession, root: str) -> DataFrame:
    return any_rows_of(calls(spark, root))


def priority_labels_of(
    df: DataFrame, lookup: Sequence[tuple[int, str]] = DEFAULT_PRIORITY_NAMES
) -> DataFrame:
    """Each call row paired with the priority names its ``FinalPriority`` has in ``lookup``."""
    labelled = label_from_lookup(
        df.sparkSession,
        df.select("RowID", "FinalPriority"),
        "FinalPriority",
        lookup,
        "FinalPriority INT, PriorityName STRING",
    )
    return labelled.select("RowID", "FinalPriority", "PriorityName")


def priority_labels(spark: SparkSession, root: str) -> DataFrame:
    return priority_labels_of(calls(spark, root))


PRIORITY_LABELS_SQL = """
SELECT RowID, f.FinalPriority, p.PriorityName
FROM fire_calls f
JOIN (VALUES (2, 'Non-Emergency'), (3, 'Emergency')) AS p(FinalPriority, PriorityName)
  ON f.FinalPriority = p.FinalPriority
"""


# -- distinct values and counts -----------------------------------------------------------


def distinct_call_type_count_of(df: DataFrame) -> DataFrame:
    """Number of distinct non-NULL call types, compared exactly."""
    return df.where(F.col("CallType").isNotNull()).agg(F.count_distinct("CallType").alias("DistinctCallType"))


def distinct_call_type_count(spark: SparkSession, root: str) -> DataFrame:
    return distinct_call_type_count_of(calls(spark, root))


DISTINCT_CALL_TYPE_COUNT_SQL = """
SELECT count(DISTINCT CallType) AS DistinctCallType FROM fire_calls
"""


def distinct_call_types_of(df: DataFrame) -> DataFrame:
    """Each distinct non-NULL call type once."""
    return df.select("CallType").where(F.col("CallType").isNotNull()).distinct()


def distinct_call_types(spark: SparkSession, root: str) -> DataFrame:
    return distinct_call_types_of(calls(spark, root))


DISTINCT_CALL_TYPES_SQL = """
SELECT DISTINCT CallType FROM fire_calls WHERE CallType IS NOT NULL
"""


def years_covered_of(df: DataFrame) -> DataFrame:
    """Distinct calendar years of dated calls, ascending; a NULL year first when some row
    is undated."""
    years = with_call_date(df.select("CallDate")).select(F.year(CALL_DATE).alias("year")).distinct()
    return years.orderBy(F.col("year").asc_nulls_first())


def years_covered(spark: SparkSession, root: str) -> DataFrame:
    return years_covered_of(calls(spark, root))


YEARS_COVERED_SQL = f"""
SELECT DISTINCT CAST(year({DATED_SQL}) AS INTEGER) AS year FROM fire_calls
"""


def top_call_types_of(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL call types with their row counts, largest first."""
    counts = df.where(F.col("CallType").isNotNull()).groupBy("CallType").count()
    return top_k(counts, [F.col("count").desc(), F.col("CallType")], k)


def top_call_types(spark: SparkSession, root: str) -> DataFrame:
    return top_call_types_of(calls(spark, root))


# The row counts a top-10 call-type report must show (ties may be filled by any type).
TOP_CALL_TYPE_COUNTS_SQL = """
SELECT count(*) AS count FROM fire_calls WHERE CallType IS NOT NULL
GROUP BY CallType ORDER BY count DESC LIMIT 10
"""

# The report itself: equal counts are ordered by call type.
TOP_CALL_TYPES_SQL = """
SELECT CallType, count(*) AS count FROM fire_calls WHERE CallType IS NOT NULL
GROUP BY CallType ORDER BY count DESC, CallType ASC LIMIT 10
"""


def call_types_in_year_of(df: DataFrame, year: int = 2018) -> DataFrame:
    """Distinct call types (NULL included) among calls dated in ``year``."""
    return dated_in_year(df.select("CallType", "CallDate"), year).select("CallType").distinct()


def call_types_in_year(spark: SparkSession, root: str) -> DataFrame:
    return call_types_in_year_of(calls(spark, root))


CALL_TYPES_IN_YEAR_SQL = f"""
SELECT DISTINCT CallType FROM fire_calls WHERE year({DATED_SQL}) = 2018
"""


def busiest_months_of(df: DataFrame, year: int = 2018) -> DataFrame:
    """Call rows per month of ``year``, busiest month first."""
    monthly = dated_in_year(df.select("CallDate"), year).groupBy(F.month(CALL_DATE).alias("Month"))
    counted = monthly.agg(F.count(F.lit(1)).alias("TotalCalls"))
    return counted.orderBy(F.col("TotalCalls").desc(), F.col("Month"))


def busiest_months(spark: SparkSession, root: str) -> DataFrame:
    return busiest_months_of(calls(spark, root))


BUSIEST_MONTHS_SQL = f"""
SELECT CAST(month({DATED_SQL}) AS INTEGER) AS Month, count(*) AS TotalCalls
FROM fire_calls WHERE year({DATED_SQL}) = 2018 GROUP BY 1
"""


def worst_delays_of(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` call rows with the largest delay (NULL delays last), with their neighbourhood;
    equal delays are ordered by neighbourhood, so the report is reproducible."""
    order = [F.col("Delay").desc_nulls_last(), F.col("Neighborhood").asc_nulls_first()]
    return top_k(df.select("Neighborhood", "Delay"), order, k)


def worst_delays(spark: SparkSession, root: str) -> DataFrame:
    return worst_delays_of(calls(spark, root))


# The delays a top-20 report must show.
WORST_DELAY_VALUES_SQL = """
SELECT Delay FROM fire_calls ORDER BY Delay DESC NULLS LAST LIMIT 20
"""

# The report itself, with its tie-break.
WORST_DELAYS_SQL = """
SELECT Neighborhood, Delay FROM fire_calls ORDER BY Delay DESC NULLS LAST, Neighborhood ASC NULLS FIRST LIMIT 20
"""


def worst_neighborhoods_in_year_of(df: DataFrame, year: int = 2018) -> DataFrame:
    """Largest delay per neighbourhood (NULL its own group) among calls dated in ``year``,
    worst first, NULL delays last."""
    dated = dated_in_year(df.select("Neighborhood", "Delay", "CallDate"), year)
    grouped = dated.groupBy("Neighborhood").agg(F.max("Delay").alias("MaxDelay"))
    return grouped.orderBy(F.col("MaxDelay").desc_nulls_last(), F.col("Neighborhood"))


def worst_neighborhoods_in_year(spark: SparkSession, root: str) -> DataFrame:
    return worst_neighborhoods_in_year_of(calls(spark, root))


WORST_NEIGHBORHOODS_IN_YEAR_SQL = f"""
SELECT Neighborhood, max(Delay) AS MaxDelay FROM fire_calls
WHERE year({DATED_SQL}) = 2018 GROUP BY Neighborhood
"""


def calls_per_neighborhood_approx_of(df: DataFrame) -> DataFrame:
    """Per neighbourhood (NULL its own group), an estimate of its distinct calls; units of
    one call and repeated rows do not add calls. Relative standard error about 1%."""
    return approx_distinct_by(df, "Neighborhood", "CallNumber", "calls", rsd=0.01)


def calls_per_neighborhood_approx(spark: SparkSession, root: str) -> DataFrame:
    return calls_per_neighborhood_approx_of(calls(spark, root))


# Exact distinct calls per neighbourhood, the quantity the estimate approximates.
CALLS_PER_NEIGHBORHOOD_EXACT_SQL = """
SELECT Neighborhood, CAST(count(DISTINCT CallNumber) AS DOUBLE) AS calls FROM fire_calls GROUP BY Neighborhood
"""


def response_delay_percentiles_of(df: DataFrame) -> DataFrame:
    """Per battalion and call year (NULL its own group, undated calls with a NULL year), the
    approximate median and 90th-percentile response delay, each a delay of the group within
    1% of the target rank. Quantile summaries merge across tasks, so a busy battalion costs
    no more shuffle than a quiet one."""
    dated = with_call_date(df.select("Battalion", "CallDate", "Delay"))
    yearly = dated.select("Battalion", F.year(CALL_DATE).alias("year"), "Delay")
    return approx_quantiles_by(yearly, ["Battalion", "year"], "Delay", [0.5, 0.9], ["p50", "p90"], accuracy=10000)


def response_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return response_delay_percentiles_of(calls(spark, root))


# The delays of each battalion and year, from which the percentiles are taken.
RESPONSE_DELAYS_BY_BATTALION_YEAR_SQL = f"""
SELECT Battalion, CAST(year({DATED_SQL}) AS INTEGER) AS year, Delay FROM fire_calls WHERE Delay IS NOT NULL
"""


# -- neighbourhood and zip-code analysis ----------------------------------------------------


def neighborhood_zip_counts_of(df: DataFrame, counted: str | None = None, name: str = "FireCallCounts") -> DataFrame:
    """Call rows per (Neighborhood, Zipcode) pair, NULL a value of its own in either column;
    with ``counted``, only rows where that column is not NULL count."""
    return df.groupBy("Neighborhood", "Zipcode").agg(F.count(counted or F.lit(1)).alias(name))


def neighborhood_zip_counts(spark: SparkSession, root: str) -> DataFrame:
    return neighborhood_zip_counts_of(calls(spark, root))


NEIGHBORHOOD_ZIP_COUNTS_SQL = """
SELECT Neighborhood, Zipcode, count(*) AS FireCallCounts FROM fire_calls GROUP BY Neighborhood, Zipcode
"""

_CATEGORY_FEATURES = ("Neighborhood", "Zipcode")


def category_indexes_of(df: DataFrame) -> DataFrame:
    """Frequency-rank indexes of neighbourhoods and zip codes over neighbourhood-zip pairs.

    Neighbourhoods are ranked by the number of pairs they occur in (pairs with no
    neighbourhood dropped), zip codes by the number of remaining pairs with a zip code.
    Rows ``(feature, label, idx)``; ties by label text ascending.
    """
    return category_ranks(neighborhood_zip_counts_of(df).where("Neighborhood IS NOT NULL"), _CATEGORY_FEATURES)


def category_indexes(spark: SparkSession, root: str) -> DataFrame:
    return category_indexes_of(calls(spark, root))


_RANKED_PAIRS_SQL = """
WITH pairs AS (
  SELECT Neighborhood, Zipcode, count(*) AS FireCallCounts
  FROM fire_calls GROUP BY Neighborhood, Zipcode HAVING Neighborhood IS NOT NULL
),
nb AS (
  SELECT Neighborhood AS label,
         CAST(row_number() OVER (ORDER BY count(*) DESC, Neighborhood) - 1 AS DOUBLE) AS idx
  FROM pairs GROUP BY Neighborhood
),
zp AS (
  SELECT CAST(Zipcode AS VARCHAR) AS label,
         CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(Zipcode AS VARCHAR)) - 1 AS DOUBLE) AS idx
  FROM pairs WHERE Zipcode IS NOT NULL GROUP BY Zipcode
)
"""

CATEGORY_INDEXES_SQL = (
    _RANKED_PAIRS_SQL
    + """
SELECT 'Neighborhood' AS feature, label, idx FROM nb
UNION ALL
SELECT 'Zipcode' AS feature, label, idx FROM zp
"""
)


def neighborhood_zip_correlation_of(df: DataFrame, counted: str | None = None, name: str = "FireCallCounts") -> DataFrame:
    """Pearson correlation matrix of neighbourhood index, zip-code index and call count over
    the neighbourhood-zip pairs that have both, as 9 rows ``(feature_a, feature_b, corr)``.

    With ``counted``, only calls where that column is not NULL count. The indexes are frequency
    ranks among pairs, not measures of the places themselves, so the coefficients describe how
    pair frequency lines up with rank, not an association between neighbourhoods and zip codes.
    """
    pairs = neighborhood_zip_counts_of(df, counted, name).where("Neighborhood IS NOT NULL")
    pairs = pairs.select(F.col("Neighborhood"), F.col("Zipcode").cast("string").alias("Zipcode"), name)
    ranks = category_ranks(pairs, _CATEGORY_FEATURES)
    for feature in _CATEGORY_FEATURES:
        index = ranks.where(F.col("feature") == feature)
        pairs = pairs.join(index.select(F.col("label").alias(feature), F.col("idx").alias(f"{feature}Indexed")), feature)
    return correlation_matrix(pairs, ["NeighborhoodIndexed", "ZipcodeIndexed", name])


def neighborhood_zip_correlation(spark: SparkSession, root: str) -> DataFrame:
    return neighborhood_zip_correlation_of(calls(spark, root))


def neighborhood_zip_typed_correlation(spark: SparkSession, root: str) -> DataFrame:
    """:func:`neighborhood_zip_correlation_of`, counting only calls of a known type."""
    return neighborhood_zip_correlation_of(calls(spark, root), "CallType", "FireCallCount")


NEIGHBORHOOD_ZIP_CORRELATION_SQL = (
    _RANKED_PAIRS_SQL
    + """,
samples AS (
  SELECT nb.idx AS NeighborhoodIndexed, zp.idx AS ZipcodeIndexed, CAST(p.FireCallCounts AS DOUBLE) AS FireCallCounts
  FROM pairs p JOIN nb ON p.Neighborhood = nb.label JOIN zp ON CAST(p.Zipcode AS VARCHAR) = zp.label
),
features(name, pos) AS (VALUES ('NeighborhoodIndexed', 0), ('ZipcodeIndexed', 1), ('FireCallCounts', 2)),
long AS (
  SELECT row_number() OVER () AS sample, * FROM samples
),
vals AS (
  SELECT sample, 'NeighborhoodIndexed' AS name, NeighborhoodIndexed AS v FROM long
  UNION ALL SELECT sample, 'ZipcodeIndexed', ZipcodeIndexed FROM long
  UNION ALL SELECT sample, 'FireCallCounts', FireCallCounts FROM long
)
SELECT a.name AS feature_a, b.name AS feature_b,
       CASE WHEN a.name = b.name THEN 1.0
            WHEN stddev_pop(x.v) = 0 OR stddev_pop(y.v) = 0 THEN 'NaN'::DOUBLE
            ELSE corr(x.v, y.v) END AS corr
FROM features a CROSS JOIN features b
JOIN vals x ON x.name = a.name
JOIN vals y ON y.name = b.name AND y.sample = x.sample
GROUP BY a.name, b.name
"""
)

# The same with only the calls of a known type counted.
NEIGHBORHOOD_ZIP_TYPED_CORRELATION_SQL = NEIGHBORHOOD_ZIP_CORRELATION_SQL.replace(
    "count(*) AS FireCallCounts", "count(CallType) AS FireCallCounts"
).replace("FireCallCounts", "FireCallCount")


# -- response targets -------------------------------------------------------------------------


def response_compliance_of(df: DataFrame, minutes: float = 5) -> DataFrame:
    """Per neighbourhood and year: calls, those whose first unit came within ``minutes``, and
    their share.

    Rows of one call number within a group are one call; its response is the smallest delay of
    its units. Undated rows and calls without any delay are left out.
    """
    dated = with_call_date(df.select("CallDate", "Neighborhood", "CallNumber", "Delay")).where(F.col(CALL_DATE).isNotNull())
    first = dated.groupBy("Neighborhood", F.year(CALL_DATE).alias("year"), "CallNumber").agg(F.min("Delay").alias("response"))
    groups = first.where("response IS NOT NULL").groupBy("Neighborhood", "year")
    found = groups.agg(F.count("*").alias("calls"), F.count_if(F.col("response") <= minutes).alias("in_time"))
    return found.withColumn("share", F.col("in_time") / F.col("calls"))


def response_compliance(spark: SparkSession, root: str) -> DataFrame:
    return response_compliance_of(calls(spark, root))


RESPONSE_COMPLIANCE_SQL = f"""
WITH first AS (
  SELECT Neighborhood, CAST(year({DATED_SQL}) AS INTEGER) AS year, CallNumber, min(Delay) AS response
  FROM fire_calls WHERE {DATED_SQL} IS NOT NULL GROUP BY ALL
)
SELECT Neighborhood, year, count(*) AS calls, count(*) FILTER (WHERE response <= 5) AS in_time,
       count(*) FILTER (WHERE response <= 5) / count(*) AS share
FROM first WHERE response IS NOT NULL GROUP BY Neighborhood, year
"""


# -- profile of the raw table -----------------------------------------------------------------


def calls_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, empty texts, distinct values and the most frequent value's count for each column."""
    return column_profile(calls(spark, root))


CALLS_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, coalesce(max(n) FILTER (WHERE v IS NULL), 0) AS nulls,
       coalesce(sum(n) FILTER (WHERE CAST(v AS VARCHAR) = ''), 0) AS empties, count(v) AS distinct_values,
       coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS top_count
FROM (SELECT {name} AS v, count(*) AS n FROM fire_calls GROUP BY ALL)"""
    for name in FIRE_CALLS_SCHEMA.names
)
