"""Jobs over landed poll reports."""

from pyspark.sql import DataFrame, SparkSession

from trackline.operators import reports
from trackline.session import use_utc
from trackline.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return reports.parse_position_reports(read_table(spark, tables_dir, "position_reports"))


def parse_position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct landed report decoded into a typed fix or a reason for rejecting it."""
    return _parsed(spark, tables_dir).select(
        "object_id", "ingest_seq", "outcome", "longitude", "latitude", "timestamp_utc"
    )


def report_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC landing day, accepted reports and rejects by reason."""
    return reports.report_reject_counts(_parsed(spark, tables_dir))


_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')"
_DECIMAL_TEXT = r"\s*[+-]?\d+(\.\d*)?([eE][+-]?\d+)?\s*"
_INTEGER_TEXT = r"\s*[+-]?\d+\s*"


def _coordinate_sql(path: str) -> str:
    t = f"json_type(doc, '{path}')"
    s = f"json_extract_string(doc, '{path}')"
    v = (
        f"CASE WHEN {t} IN {_NUMBER_TYPES} THEN TRY_CAST(json_extract(doc, '{path}') AS DOUBLE) "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{_DECIMAL_TEXT}') "
        f"THEN TRY_CAST(regexp_replace({s}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
    )
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _epoch_sql(path: str) -> str:
    t = f"json_type(doc, '{path}')"
    s = f"json_extract_string(doc, '{path}')"
    v = (
        f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(doc, '{path}') AS BIGINT) "
        f"WHEN {t} IN {_NUMBER_TYPES} THEN TRY_CAST(trunc(TRY_CAST(json_extract(doc, '{path}') AS DOUBLE)) AS BIGINT) "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{_INTEGER_TEXT}') "
        f"THEN TRY_CAST(regexp_replace({s}, '^\\s+|\\s+$', '', 'g') AS BIGINT) END"
    )
    return f"CASE WHEN {v} BETWEEN -62135596800 AND 253402300799 THEN {v} END"


def _present(path: str) -> str:
    return f"coalesce(json_type(doc, '{path}') NOT IN ('NULL'), FALSE)"


PARSED_REPORTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (object_id, ingest_seq) object_id, ingest_seq, received_at, payload
           FROM position_reports),
j AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN TRY_CAST(payload AS JSON) END AS doc
      FROM r),
v AS (SELECT object_id, ingest_seq, received_at, doc,
             {_coordinate_sql('$.position.latitude')} AS lat,
             {_coordinate_sql('$.position.longitude')} AS lon,
             {_epoch_sql('$.timestamp')} AS epoch
      FROM j),
o AS (SELECT *, CASE
        WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'not_json'
        WHEN NOT ({_present('$.timestamp')} AND coalesce(json_type(doc, '$.position') = 'OBJECT', FALSE)
                  AND {_present('$.position.latitude')} AND {_present('$.position.longitude')}) THEN 'missing_field'
        WHEN lat IS NULL OR lon IS NULL THEN 'bad_number'
        WHEN epoch IS NULL THEN 'bad_epoch'
        ELSE 'accepted' END AS outcome
      FROM v)
SELECT object_id, ingest_seq, received_at, outcome,
       CASE WHEN outcome = 'accepted' THEN lon END AS longitude,
       CASE WHEN outcome = 'accepted' THEN lat END AS latitude,
       CASE WHEN outcome = 'accepted' THEN to_timestamp(epoch) END AS timestamp_utc
FROM o
"""

PARSE_POSITION_REPORTS_SQL = f"""
SELECT object_id, ingest_seq, outcome, longitude, latitude, timestamp_utc FROM ({PARSED_REPORTS_SQL}) p
"""

REPORT_REJECT_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, outcome, count(*) AS reports
FROM ({PARSED_REPORTS_SQL}) p GROUP BY ALL
"""

# Accepted reports as they are appended to the log.
INGEST_POSITION_REPORTS_SQL = f"""
SELECT object_id, ingest_seq, longitude, latitude, timestamp_utc,
       CAST(timezone('UTC', timestamp_utc) AS DATE) AS datestamp
FROM ({PARSED_REPORTS_SQL}) p WHERE outcome = 'accepted'
"""
