"""DuckDB reference queries for the ``ingest`` jobs, run against views of the raw tables."""

from sensorframe.schemas import (
    CONTEXT_COLUMNS,
    ENVIRONMENT,
    INHALER_COLUMN,
    SUBMITTED_QUESTIONNAIRE,
    SYMPTOMS,
    SYNCED_READINGS,
)

TIME_PATTERN = "[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]"
READING_TIMESTAMP = """TIMESTAMP '2020-01-01' + to_days(date) + to_seconds(
    try_cast(split_part(trim(time, ' '), ':', 1) AS BIGINT) * 3600
    + try_cast(split_part(trim(time, ' '), ':', 2) AS BIGINT) * 60
    + try_cast(split_part(trim(time, ' '), ':', 3) AS BIGINT))"""


def nan_to_null_sql(*columns: str) -> str:
    """Build a select list that replaces NaN with null in the given columns."""
    return ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in columns
    )


def _is_integer_sql(expr: str, sql_type: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS {sql_type}) IS NOT NULL)"


def _is_decimal_sql(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(regexp_full_match({expr}, '{pattern}') AND coalesce(isfinite(try_cast({expr} AS DOUBLE)), false))"


def _field_at_sql(position: str) -> str:
    field = f"trim(fields[{position}], ' ')"
    return f"CASE WHEN {field} NOT IN ('', 'NA', 'NaN', 'null') THEN {field} END"


def _named_field_sql(name: str) -> str:
    return _field_at_sql(f"list_position(header, '{name}')") + f" AS {name}"


FILES = r"""
SELECT file_id, file_name, [trim(name, ' ') FOR name IN string_split(lines[1], ',')] AS header, lines[2:] AS body
FROM (
    SELECT file_id, file_name,
           [l FOR l IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') IF l <> ''] AS lines
    FROM watch_files)
WHERE len(lines) > 0"""

_LINES = f"""
SELECT *, string_split(line, ',') AS fields
FROM (SELECT file_id, file_name, header, unnest(body) AS line FROM ({FILES}))"""

_VALIDATED_LINES = f"""
SELECT *, CASE
    WHEN len(fields) > len(header) THEN 'extra_fields'
    WHEN user_key IS NOT NULL AND NOT {_is_integer_sql("user_key", "BIGINT")} THEN 'user_key'
    WHEN date IS NOT NULL AND NOT {_is_integer_sql("date", "INTEGER")} THEN 'date'
    WHEN NOT regexp_full_match(time, '{TIME_PATTERN}') THEN 'time'
    WHEN hr IS NOT NULL AND NOT {_is_decimal_sql("hr")} THEN 'hr'
    WHEN steps IS NOT NULL AND NOT {_is_decimal_sql("steps")} THEN 'steps'
    WHEN intensity IS NOT NULL AND NOT {_is_decimal_sql("intensity")} THEN 'intensity' END AS reason
FROM (SELECT *, {", ".join(map(_named_field_sql, ["user_key", "date", "time", "hr", "steps", "intensity"]))}
      FROM ({_LINES}))"""

COMBINED_READINGS = f"""
SELECT *, {READING_TIMESTAMP} AS datetime
FROM (SELECT file_id, try_cast(user_key AS BIGINT) AS user_key, try_cast(date AS INTEGER) AS date, time,
             try_cast(hr AS DOUBLE) AS hr, try_cast(steps AS DOUBLE) AS steps,
             try_cast(intensity AS DOUBLE) AS intensity
      FROM ({_VALIDATED_LINES}) WHERE reason IS NULL)"""

QUARANTINED_LINES = f"SELECT file_id, file_name, line, reason FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"

FILE_SCHEMAS = f"""
WITH names AS (
    SELECT file_id, unnest(header) AS column_name, unnest(range(1, len(header) + 1))::INTEGER AS position
    FROM ({FILES})),
cells AS (
    SELECT file_id, position, column_name, {_field_at_sql("position")} AS cell
    FROM names LEFT JOIN (SELECT * FROM ({_LINES}) WHERE len(fields) <= len(header)) USING (file_id))
SELECT file_id, position, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN count(*) FILTER ({_is_integer_sql("cell", "BIGINT")}) = count(cell) THEN 'bigint'
            WHEN count(*) FILTER ({_is_decimal_sql("cell")}) = count(cell) THEN 'double'
            WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) = count(cell) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(cell) AS n_values
FROM cells GROUP BY file_id, position, column_name"""

FILE_PROFILE = f"""
WITH total AS (SELECT count(*) AS n FROM ({_LINES}) WHERE len(fields) <= len(header))
SELECT column_name, count(*) AS n_files, (SELECT n FROM total) AS n_rows,
       ((SELECT n FROM total) - sum(n_values))::BIGINT AS n_missing
FROM ({FILE_SCHEMAS}) GROUP BY column_name"""

READING_STATUSES = f"""
SELECT CASE WHEN user_key IS NULL THEN 'no_user' WHEN date IS NULL THEN 'no_date'
            WHEN time IS NULL OR NOT regexp_full_match(trim(time, ' '), '{TIME_PATTERN}') THEN 'bad_time'
            WHEN hr IS NULL THEN 'no_hr' ELSE 'ok' END AS status,
       count(*) AS n_rows, count(DISTINCT user_key) AS n_users,
       count(*) - count(DISTINCT (user_key, date, time, hr, steps, intensity)) AS n_repeats
FROM (SELECT user_key, date, time, {nan_to_null_sql("hr", "steps", "intensity")} FROM watch_readings)
GROUP BY status"""

QUESTIONNAIRE_HEAD = "SELECT * FROM daily_questionnaire ORDER BY entry_id LIMIT 5"

_RAW_COLUMNS = {
    "watch_readings": SYNCED_READINGS.names,
    "daily_environment": [*ENVIRONMENT.names, "pollen"],
    "daily_questionnaire": [*SUBMITTED_QUESTIONNAIRE.names, "note"],
}
MISSING_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, {len(columns)} AS n_columns,
        count(*) FILTER ({name} IS NULL OR (typeof({name}) = 'DOUBLE' AND {name}::VARCHAR LIKE '%nan')) AS n_missing
        FROM {table}"""
    for table, columns in _RAW_COLUMNS.items()
    for name in columns
)

DUPLICATE_DAY_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, user_key, date, count(*) AS n_rows,
               count(DISTINCT ({", ".join([*answer_columns, *numeric_columns])})) AS n_versions,
               min({id_column}) AS first_id, max({id_column}) AS last_id
        FROM (SELECT * REPLACE ({nan_to_null_sql(*numeric_columns)}) FROM {table})
        WHERE user_key IS NOT NULL AND date IS NOT NULL GROUP BY user_key, date HAVING count(*) > 1"""
    for table, id_column, answer_columns, numeric_columns in [
        ("daily_environment", "env_id", (), CONTEXT_COLUMNS),
        ("daily_questionnaire", "entry_id", SYMPTOMS, (INHALER_COLUMN,)),
    ]
)
