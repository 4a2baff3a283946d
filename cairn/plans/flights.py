"""Departure-delay and flight-summary jobs.

``departure_delays`` has one row per scheduled departure: ``date`` is packed ``MMddHHmm``
text without a year, ``delay`` is minutes (negative when early), ``distance`` miles.
``airports`` is a small lookup list of airports (an IATA code may appear on several rows);
``flight_summaries`` holds yearly passenger-flight counts per country pair, with the year
only in the delivered file name.

``*_SQL`` constants state results in SQL over tables of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.dates import PACKED_MONTH_DAY, DateSpec, with_parsed_dates
from cairn.functions.numbers import strict_int
from cairn.operators.aggregates import approx_quantiles_by, when_count
from cairn.operators.relational import top_k, union_by_position
from cairn.sinks.files import write_folder
from cairn.sinks.jdbc import append_jdbc
from cairn.sinks.tables import drop_table, ensure_database, publish_external_table, publish_managed_table
from cairn.sinks.workspace import fresh_folder, staged
from cairn.sources.catalog import publish_global_view, read_global_view, read_table as read_catalog_table, session_view
from cairn.sources.files import DISTINCT_EMPTY_STRINGS, read_columnar, read_delimited
from cairn.sources.jdbc import read_jdbc
from cairn.tables import DEPARTURES_DDL, DEPARTURES_SCHEMA, FLIGHT_SUMMARY_DDL, read_table

DEPARTURES = "departure_delays"
AIRPORTS = "airports"
SUMMARIES = "flight_summaries"

# Name under which departures are queried in SQL text.
DEPARTURES_VIEW = "us_daily_flights_tbl"


def departures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DEPARTURES)


# -- SQL over a session view --------------------------------------------------------------


def long_haul_top_of(df: DataFrame, threshold: int = 1000, k: int = 10) -> DataFrame:
    """The ``k`` longest departures over ``threshold`` miles, asked in SQL over session view
    ``us_daily_flights_tbl``; fails if that name is taken. Equal distances are ordered by
    route, so the report is reproducible."""
    with session_view(df, DEPARTURES_VIEW) as view:
        return df.sparkSession.sql(
            f"SELECT distance, origin, destination FROM {view} "
            f"WHERE distance > :threshold ORDER BY distance DESC, origin, destination LIMIT {int(k)}",
            args={"threshold": threshold},
        )


def long_haul_top(spark: SparkSession, root: str) -> DataFrame:
    return long_haul_top_of(departures(spark, root))


# The distances a top-10 long-haul report must show.
LONG_HAUL_DISTANCES_SQL = """
SELECT distance FROM departure_delays WHERE distance > 1000 ORDER BY distance DESC LIMIT 10
"""

LONG_HAUL_TOP_SQL = """
SELECT distance, origin, destination FROM departure_delays WHERE distance > 1000
ORDER BY distance DESC, origin ASC NULLS FIRST, destination ASC NULLS FIRST LIMIT 10
"""


def route_delays_top_of(
    df: DataFrame, origin: str = "SFO", destination: str = "ORD", threshold: int = 120, k: int = 10
) -> DataFrame:
    """The ``k`` worst delays above ``threshold`` minutes on one route, from SQL text over
    the session view with the route and threshold as parameters; equal delays are ordered by
    date text."""
    with session_view(df, DEPARTURES_VIEW) as view:
        return df.sparkSession.sql(
            f"SELECT date, delay, origin, destination FROM {view} "
            "WHERE delay > :threshold AND origin = :origin AND destination = :destination "
            f"ORDER BY delay DESC, date LIMIT {int(k)}",
            args={"threshold": threshold, "origin": origin, "destination": destination},
        )


def route_delays_top(spark: SparkSession, root: str) -> DataFrame:
    return route_delays_top_of(departures(spark, root))


ROUTE_DELAY_VALUES_SQL = """
SELECT delay FROM departure_delays WHERE delay > 120 AND origin = 'SFO' AND destination = 'ORD'
ORDER BY delay DESC LIMIT 10
"""

ROUTE_DELAYS_TOP_SQL = """
SELECT date, delay, origin, destination FROM departure_delays
WHERE delay > 120 AND origin = 'SFO' AND destination = 'ORD'
ORDER BY delay DESC, date ASC NULLS FIRST LIMIT 10
"""


# -- slices, joins and unions ---------------------------------------------------------------


def delayed_route_slice(
    df: DataFrame, origin: str = "SEA", destination: str = "SFO", date_prefix: str = "1010"
) -> DataFrame:
    """Delayed departures of one route whose date text starts with ``date_prefix``.

    The prefix test is a ``LIKE 'prefix%'``, which the optimizer turns into a starts-with
    filter pushed into the scan along with the route equalities.
    """
    cond = (
        (F.col("origin") == origin)
        & (F.col("destination") == destination)
        & (F.col("delay") > 0)
        & F.col("date").like(f"{date_prefix}%")
    )
    return df.where(cond)


_SLICE_SQL = "origin = 'SEA' AND destination = 'SFO' AND delay > 0 AND date LIKE '1010%'"


def enriched_slice_of(delays: DataFrame, airports: DataFrame) -> DataFrame:
    """The delayed route slice with the origin airport's city. Every airport row with the
    origin's code matches, so a code listed three times gives three rows."""
    slice_ = delayed_route_slice(delays)
    joined = slice_.join(airports, slice_["origin"] == airports["IATA"])
    return joined.select("City", "date", "delay", "distance", "destination")


def enriched_slice(spark: SparkSession, root: str) -> DataFrame:
    return enriched_slice_of(departures(spark, root), read_table(spark, root, AIRPORTS))


ENRICHED_SLICE_SQL = f"""
SELECT a.City, d.date, d.delay, d.distance, d.destination
FROM departure_delays d JOIN airports a ON a.IATA = d.origin
WHERE {_SLICE_SQL}
"""


def with_slice_union_of(df: DataFrame) -> DataFrame:
    """All departures followed by the delayed route slice again, matched by position."""
    return union_by_position(df, delayed_route_slice(df))


def with_slice_union(spark: SparkSession, root: str) -> DataFrame:
    return with_slice_union_of(departures(spark, root))


WITH_SLICE_UNION_SQL = f"""
SELECT * FROM departure_delays
UNION ALL
SELECT * FROM departure_delays WHERE {_SLICE_SQL}
"""


# -- conversions ----------------------------------------------------------------------------


def decode_dates_of(df: DataFrame, year: int = 2024) -> DataFrame:
    """Replace the packed ``date`` by ``flight_date``, the calendar date in ``year``."""
    decoded = with_parsed_dates(df, [DateSpec("date", PACKED_MONTH_DAY, "flight_date", year)], drop_sources=True)
    return decoded.select("flight_date", "delay", "distance", "origin", "destination")


def decode_dates(spark: SparkSession, root: str) -> DataFrame:
    return decode_dates_of(departures(spark, root))


DATE_DECODE_SQL = """
WITH p AS (SELECT *, substr(left(lpad(date, 8, '0'), 8), 1, 4) AS md FROM departure_delays)
SELECT CASE WHEN regexp_full_match(md, '[0-9]{4}') THEN CAST(try_strptime('2024' || md, '%Y%m%d') AS DATE) END
         AS flight_date,
       delay, distance, origin, destination
FROM p
"""


def typed_from_text(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read departures with every column as text, then convert ``date``, ``delay`` and
    ``distance`` to integers strictly: optional sign and digits within ``int`` range, else
    NULL. ``'01011245'`` becomes ``1011245``."""
    text = read_delimited(spark, csv_path, header=True, null_value=DISTINCT_EMPTY_STRINGS)
    return text.select(
        strict_int("date").alias("date"),
        strict_int("delay").alias("delay"),
        strict_int("distance").alias("distance"),
        "origin",
        "destination",
    )


def _strict_int_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


TYPED_SQL = f"""
SELECT {_strict_int_sql('date')} AS date, delay, distance, origin, destination FROM departure_delays
"""


# -- aggregates -------------------------------------------------------------------------------


def origin_delay_stats_of(df: DataFrame) -> DataFrame:
    """Per origin text (NULL its own group): departures, departures with a positive delay,
    mean and largest delay."""
    return df.groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"),
        when_count(F.col("delay") > 0).alias("delayed"),
        F.avg("delay").alias("avg_delay"),
        F.max("delay").alias("max_delay"),
    )


def origin_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    return origin_delay_stats_of(departures(spark, root))


ORIGIN_DELAY_STATS_SQL = """
SELECT origin, count(*) AS flights, count(*) FILTER (WHERE delay > 0) AS delayed,
       avg(delay) AS avg_delay, max(delay) AS max_delay
FROM departure_delays GROUP BY origin
"""


def delay_approx_quantiles_of(df: DataFrame) -> DataFrame:
    """Per origin with a known delay, approximate median and 90th-percentile delay, each a
    delay of that origin within 1% of the target rank."""
    return approx_quantiles_by(df, "origin", "delay", [0.5, 0.9], ["p50", "p90"], accuracy=10000)


def delay_approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return delay_approx_quantiles_of(departures(spark, root))


def summary_top_routes_of(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` country pairs with the most flights over all years: total flights and the
    number of yearly files the pair appears in, largest total first."""
    grouped = df.groupBy("ORIGIN_COUNTRY_NAME", "DEST_COUNTRY_NAME").agg(
        F.sum("count").alias("total"), F.count_distinct("source_file").alias("years")
    )
    return top_k(grouped, [F.col("total").desc(), F.col("ORIGIN_COUNTRY_NAME"), F.col("DEST_COUNTRY_NAME")], k)


def summary_top_routes(spark: SparkSession, root: str) -> DataFrame:
    return summary_top_routes_of(read_table(spark, root, SUMMARIES))


SUMMARY_TOP_TOTALS_SQL = """
SELECT CAST(sum(count) AS BIGINT) AS total FROM flight_summaries
GROUP BY ORIGIN_COUNTRY_NAME, DEST_COUNTRY_NAME ORDER BY total DESC LIMIT 10
"""

SUMMARY_TOP_ROUTES_SQL = """
SELECT ORIGIN_COUNTRY_NAME, DEST_COUNTRY_NAME, CAST(sum(count) AS BIGINT) AS total,
       count(DISTINCT source_file) AS years
FROM flight_summaries GROUP BY ORIGIN_COUNTRY_NAME, DEST_COUNTRY_NAME
ORDER BY total DESC, ORIGIN_COUNTRY_NAME, DEST_COUNTRY_NAME LIMIT 10
"""


# -- loading, publishing and sharing ------------------------------------------------------------


def load_airports(spark: SparkSession, path: str, view: str = "airports_na") -> DataFrame:
    """Tab-separated airport list with a header and inferred types, registered as session
    view ``view``. Quoted names keep their commas; empty fields become NULL."""
    airports = read_delimited(spark, path, sep="\t", header=True, infer_types=True)
    airports.createOrReplaceTempView(view)
    return airports


AIRPORTS_LOAD_SQL = """
SELECT City, NULLIF(State, '') AS State, Country, IATA FROM airports
"""


def load_summaries(spark: SparkSession, pattern: str) -> DataFrame:
    """All yearly summary files matching ``pattern`` as one table under the declared schema,
    with ``year`` from the first four characters of each file name. A malformed row fails the
    whole job (no partial output); quoted commas stay inside names; empty fields are NULL.

    The rows are read once, in full, and kept in a working folder, since a later query that
    needs only some columns would not notice a malformed value in another."""
    rows = read_delimited(spark, pattern, schema=FLIGHT_SUMMARY_DDL, header=True, mode="FAILFAST")
    year = F.substring(F.col("_metadata.file_name"), 1, 4).try_cast("int")
    return staged(rows.select("DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "count", year.alias("year")), "flight-summaries")


SUMMARIES_LOAD_SQL = """
SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, count, CAST(left(source_file, 4) AS INTEGER) AS year
FROM flight_summaries
"""

ROUNDTRIP_FORMATS = ("parquet", "orc", "avro")


def format_roundtrip_of(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet, ORC and Avro folders under ``folder`` and read each copy back
    by a path pattern; rows are tagged with the lower-case format name."""
    copies = []
    for fmt in ROUNDTRIP_FORMATS:
        write_folder(df, f"{folder}/{fmt}", fmt)
        back = read_columnar(df.sparkSession, f"{folder}/{fmt}/part-*", fmt)
        copies.append(back.select(F.lit(fmt).alias("format"), *df.columns))
    return union_by_position(*copies)


def format_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return format_roundtrip_of(read_table(spark, root, SUMMARIES), fresh_folder(spark, "summary-formats"))


FORMAT_ROUNDTRIP_SQL = """
SELECT f.format, s.DEST_COUNTRY_NAME, s.ORIGIN_COUNTRY_NAME, s.count, s.source_file
FROM flight_summaries s CROSS JOIN (VALUES ('parquet'), ('orc'), ('avro')) AS f(format)
"""


def origin_global_view_of(df: DataFrame, origin: str = "SFO") -> DataFrame:
    """Publish the departures of ``origin`` as global view
    ``us_origin_airport_<origin>_global_tmp_view`` and read it from a new session."""
    slice_ = df.where(F.col("origin") == origin).select("date", "delay", "origin", "destination")
    name = f"us_origin_airport_{origin}_global_tmp_view"
    publish_global_view(slice_, name)
    return read_global_view(df.sparkSession.newSession(), name)


def origin_global_view(spark: SparkSession, root: str) -> DataFrame:
    return origin_global_view_of(departures(spark, root))


ORIGIN_GLOBAL_VIEW_SQL = """
SELECT date, delay, origin, destination FROM departure_delays WHERE origin = 'SFO'
"""


def external_table_roundtrip_of(df: DataFrame, path: str, table: str = "us_flights_delay_tbl") -> DataFrame:
    """Publish ``df`` as table ``table`` with its files at ``path``, read it by name, drop
    the table and read the files, which outlive it, from ``path``."""
    spark = df.sparkSession
    publish_external_table(df, table, path)
    by_name = read_catalog_table(spark, table)
    if by_name.columns != df.columns or by_name.count() != df.count():
        raise RuntimeError(f"table {table} does not read back as published")
    drop_table(spark, table)
    return spark.read.parquet(path)


def external_table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    df = departures(spark, root).to(DEPARTURES_SCHEMA)
    return external_table_roundtrip_of(df, fresh_folder(spark, "us_flights_delay"))


DEPARTURES_SQL = """
SELECT date, delay, distance, origin, destination FROM departure_delays
"""

MANAGED_DATABASE = "learn_spark_db"


def managed_table_from_text(
    spark: SparkSession, csv_path: str, table: str = "managed_us_delay_flights_tbl", database: str = MANAGED_DATABASE
) -> DataFrame:
    """Read delimited departures with a header line under the declared schema, create
    ``database`` if absent (a new one in a fresh shared folder), publish a managed table in
    it, replacing an older one, and read it back by qualified name."""
    rows = read_delimited(spark, csv_path, schema=DEPARTURES_DDL, header=True, null_value=DISTINCT_EMPTY_STRINGS)
    ensure_database(spark, database, fresh_folder(spark, database))
    name = f"{database}.{table}"
    publish_managed_table(rows, name)
    return read_catalog_table(spark, name)


def delays_to_database(
    spark: SparkSession,
    csv_path: str,
    *,
    url: str,
    table: str,
    user: str,
    password: str,
    year: int = 2024,
    driver: str | None = None,
) -> DataFrame:
    """Load delimited departures with inferred types, rename ``date`` to ``flight_date`` and
    decode it to a calendar date in ``year``, append the rows to database table ``table`` and
    read the table back. Each run appends another copy."""
    raw = read_delimited(spark, csv_path, header=True, infer_types=True)
    decoded = decode_dates_of(raw, year)
    append_jdbc(decoded, url, table, user=user, password=password, driver=driver)
    return read_jdbc(spark, url, table, user=user, password=password, driver=driver)


# -- data quality and trends ------------------------------------------------------------------


def load_headerless_delays(spark: SparkSession, path: str) -> DataFrame:
    """Departures from delimited text without a header line; every line is a record, and a
    delay or distance that is no integer becomes NULL."""
    return read_delimited(spark, path, schema=DEPARTURES_SCHEMA, header=False, null_value=DISTINCT_EMPTY_STRINGS)


def airport_code_audit_of(departures: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes of departures that the airport list lacks or repeats, with the number of their
    listings, departures and arrivals. Joining on such codes loses or multiplies flights."""
    ends = F.array(
        F.struct(F.col("origin").alias("code"), F.lit(1).alias("out"), F.lit(0).alias("in")),
        F.struct(F.col("destination").alias("code"), F.lit(0).alias("out"), F.lit(1).alias("in")),
    )
    codes = departures.select(F.inline(ends)).where("code IS NOT NULL").groupBy("code")
    codes = codes.agg(F.sum("out").alias("departures"), F.sum("in").alias("arrivals"))
    listed = airports.groupBy(F.col("IATA").alias("code")).agg(F.count("*").alias("listings"))
    found = codes.join(listed, "code", "left").withColumn("listings", F.coalesce("listings", F.lit(0)))
    return found.where("listings <> 1").select("code", "listings", "departures", "arrivals")


def airport_code_audit(spark: SparkSession, root: str) -> DataFrame:
    return airport_code_audit_of(departures(spark, root), read_table(spark, root, AIRPORTS))


AIRPORT_CODE_AUDIT_SQL = """
WITH ends AS (
  SELECT origin AS code, 1 AS o, 0 AS i FROM departure_delays
  UNION ALL SELECT destination, 0, 1 FROM departure_delays
)
SELECT code, (SELECT count(*) FROM airports WHERE IATA = code) AS listings,
       CAST(sum(o) AS BIGINT) AS departures, CAST(sum(i) AS BIGINT) AS arrivals
FROM ends GROUP BY code HAVING listings <> 1
"""


def daily_delay_trend_of(df: DataFrame, year: int = 2024) -> DataFrame:
    """Per origin and day: departures, mean delay, and the mean delay of the seven calendar days
    that end on it, every departure weighing the same. Undated rows are left out."""
    dated = decode_dates_of(df, year).where("flight_date IS NOT NULL")
    days = dated.groupBy("origin", "flight_date").agg(
        F.count("*").alias("flights"), F.count("delay").alias("known"), F.sum("delay").alias("total")
    )
    week = Window.partitionBy("origin").orderBy(F.unix_date("flight_date")).rangeBetween(-6, 0)
    return days.select(
        "origin", "flight_date", "flights",
        F.try_divide("total", "known").alias("avg_delay"),
        F.try_divide(F.sum("total").over(week), F.sum("known").over(week)).alias("avg_delay_7d"),
    )


def daily_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    return daily_delay_trend_of(departures(spark, root))


DAILY_DELAY_TREND_SQL = f"""
WITH dated AS ({DATE_DECODE_SQL}),
days AS (
  SELECT origin, flight_date, count(*) AS flights, avg(delay) AS avg_delay, sum(delay) AS total, count(delay) AS known
  FROM dated WHERE flight_date IS NOT NULL GROUP BY origin, flight_date
)
SELECT a.origin, a.flight_date, a.flights, a.avg_delay, sum(b.total) / nullif(sum(b.known), 0) AS avg_delay_7d
FROM days a JOIN days b ON a.origin = b.origin AND b.flight_date BETWEEN a.flight_date - 6 AND a.flight_date
GROUP BY ALL
"""
