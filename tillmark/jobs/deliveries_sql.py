"""DuckDB reference queries for ``tillmark.jobs.deliveries``."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillmark.sources import layouts


def _split_fields(text: str) -> str:
    return f"""regexp_extract_all(',' || {text}, ',("(?:[^"]|"")*"|[^,]*)', 1)"""


_UNQUOTED = """if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)"""

_REAL_DATE = r"""try(make_date(parts[1]::INT, parts[2]::INT, parts[3]::INT)) >= DATE '0001-01-01'"""

# ``all_cells`` has one row per field of every record; ``forms`` lists its matching non-TEXT types.
# ``cells`` is restricted to CSV files with a header and records with the header's field count.
CELLS = rf"""
headed AS (
    SELECT file_path, {_split_fields("header")} AS fields FROM csv_files
    WHERE file_path ILIKE '%.csv' AND header IS NOT NULL
),
header_columns AS (
    SELECT file_path, position, {_UNQUOTED} AS column_name
    FROM (SELECT file_path, generate_subscripts(fields, 1) AS position, unnest(fields) AS field
          FROM headed)
),
split_records AS (SELECT file_path, record_id, {_split_fields("body")} AS fields FROM csv_records),
raw_cells AS (
    SELECT *, CASE WHEN field <> '' THEN {_UNQUOTED} END AS text,
           nullif(regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS value,
           regexp_split_to_array(value, '[-: T]') AS parts
    FROM (SELECT file_path, record_id, len(fields) AS width,
                 generate_subscripts(fields, 1) AS position, unnest(fields) AS field
          FROM split_records)
),
all_cells AS (
    SELECT * EXCLUDE (parts), list_distinct([
        CASE WHEN lower(value) IN ('true', 'false') THEN 'BOOLEAN' END,
        CASE WHEN regexp_full_match(value, '[+-]?\d+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
             THEN 'BIGINT' END,
        CASE WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN 'NUMERIC' END,
        CASE WHEN regexp_full_match(value, '\d\d\d\d-\d\d?-\d\d?') AND {_REAL_DATE} THEN 'DATE' END,
        CASE WHEN regexp_full_match(value, '\d\d\d\d-\d\d?-\d\d?[ T]\d\d?:\d\d?:\d\d?')
              AND {_REAL_DATE}
              AND try(parts[4]::INT < 24 AND parts[5]::INT < 60 AND parts[6]::INT < 60)
             THEN 'TIMESTAMP' END
    ]) AS forms
    FROM raw_cells
),
cells AS (SELECT c.* FROM all_cells c JOIN headed USING (file_path) WHERE width = len(fields)),
candidates(form, preference) AS (
    VALUES ('BOOLEAN', 1), ('BIGINT', 2), ('NUMERIC', 3), ('DATE', 4), ('TIMESTAMP', 5)
),
misfits AS (
    SELECT file_path, position, form, preference, count(value) AS filled, count(*) AS seen,
           min(record_id) FILTER (value IS NOT NULL AND NOT list_contains(forms, form)) AS misfit
    FROM cells, candidates GROUP BY ALL
),
column_types AS (
    SELECT file_path, position, column_name,
           coalesce(arg_min(form, preference) FILTER (misfit IS NULL AND filled > 0), 'TEXT')
               AS sql_type,
           coalesce(bool_or(filled < seen), true) AS nullable,
           CASE WHEN count(misfit) = 5 THEN max(misfit) END AS text_since
    FROM header_columns LEFT JOIN misfits USING (file_path, position) GROUP BY ALL
)"""


def _cast_cell(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return "text"
    sql_type, cast_type = {
        BooleanType: ("BOOLEAN", "BOOLEAN"),
        DateType: ("DATE", "DATE"),
        LongType: ("BIGINT", "BIGINT"),
        DecimalType: ("NUMERIC", data_type.simpleString()),
        TimestampNTZType: ("TIMESTAMP", "TIMESTAMP"),
    }[type(data_type)]
    return f"CASE WHEN list_contains(forms, '{sql_type}') THEN TRY_CAST(value AS {cast_type}) END"


def validated_records_sql(path_condition: str, schema: StructType) -> str:
    """Select each record's ``outcome``, ``column_name`` and typed columns. Requires ``CELLS``."""
    typed_columns, error_cases = [], []
    for position, column in enumerate(schema, start=1):
        value = _cast_cell(column.dataType)
        if limit := column.metadata.get("below"):
            value = f"CASE WHEN abs(TRY_CAST(value AS DECIMAL(38, 20))) < {limit} THEN {value} END"
        typed_columns.append(
            f"max({value}) FILTER (position = {position}) AS {column.name}"
        )
        error_cases.append(
            f"WHEN position = {position} AND {value} IS NULL "
            f"AND (text IS NOT NULL OR NOT {column.nullable}) THEN '{column.name}'"
        )
    return f"""
    SELECT file_path, record_id,
           CASE WHEN width <> {len(schema)} THEN 'wrong_width'
                ELSE coalesce(arg_min(if(text IS NULL, 'missing_value', 'bad_value'), position)
                              FILTER (blamed IS NOT NULL), 'loaded') END AS outcome,
           CASE WHEN width = {len(schema)} THEN arg_min(blamed, position) END AS column_name,
           {", ".join(typed_columns)}
    FROM (SELECT *, CASE {" ".join(error_cases)} END AS blamed FROM all_cells WHERE {path_condition})
    GROUP BY file_path, record_id, width"""


CSV_FILE_AUDIT = f"""
WITH {CELLS}
SELECT file_path,
       CASE WHEN file_path NOT ILIKE '%.csv' THEN 'ignored' WHEN header IS NULL THEN 'empty'
            ELSE 'read' END AS state,
       count(record_id) AS record_count, len(h.fields) AS column_count,
       if(state = 'read', count(*) FILTER (len(r.fields) < len(h.fields)), NULL) AS short_count,
       if(state = 'read', count(*) FILTER (len(r.fields) > len(h.fields)), NULL) AS long_count,
       if(state = 'read', count(*) FILTER (len(r.fields) = len(h.fields)), NULL) AS kept_count
FROM csv_files LEFT JOIN headed h USING (file_path) LEFT JOIN split_records r USING (file_path)
GROUP BY file_path, header, h.fields
"""

INFER_COLUMN_TYPES = f"WITH {CELLS} SELECT * EXCLUDE (text_since) FROM column_types"

SCHEMA_DRIFT = f"""
WITH {CELLS},
later AS (FROM column_types WHERE NOT starts_with(file_path, 'initial/')),
earlier AS (
    SELECT f.file_path, t.* EXCLUDE (file_path)
    FROM (SELECT DISTINCT file_path FROM later) f
    JOIN column_types t ON t.file_path = 'initial/' || parse_filename(f.file_path)
)
SELECT file_path, column_name,
       CASE WHEN o.position IS NULL THEN 'added' WHEN n.position IS NULL THEN 'removed'
            WHEN o.sql_type <> n.sql_type THEN 'type'
            WHEN o.nullable <> n.nullable THEN 'nullability'
            WHEN o.position <> n.position THEN 'moved' END AS change,
       o.sql_type AS old_type, n.sql_type AS new_type,
       o.nullable AS old_nullable, n.nullable AS new_nullable
FROM earlier o FULL JOIN later n USING (file_path, column_name)
WHERE change IS NOT NULL
"""

NUMERIC_STORAGE_AUDIT = f"""
WITH {CELLS},
numbers AS (
    SELECT *, split_part(ltrim(value, '+-'), '.', 1) AS whole, split_part(value, '.', 2) AS fraction
    FROM cells JOIN header_columns USING (file_path, position) WHERE value IS NOT NULL
)
SELECT file_path, column_name, max(length(ltrim(whole, '0'))) AS integer_digits,
       max(length(fraction)) AS fraction_digits,
       count(*) FILTER (whole LIKE '0_%') AS leading_zero_count,
       CASE WHEN leading_zero_count > 0 OR integer_digits + fraction_digits > 38 THEN 'string'
            WHEN bool_and(list_contains(forms, 'BIGINT')) THEN 'bigint'
            ELSE 'decimal' END AS storage
FROM numbers GROUP BY file_path, column_name
HAVING bool_and(list_contains(forms, 'NUMERIC') AND value NOT ILIKE '%e%')
"""

CSV_COLUMN_PROFILE = f"""
WITH {CELLS},
counted AS (
    SELECT *, nullif(count(value) OVER (PARTITION BY file_path, position, value), 0) AS frequency
    FROM cells
)
SELECT file_path, column_name, count(record_id) AS row_count,
       count(record_id) - count(value) AS blank_count, count(DISTINCT value) AS distinct_count,
       max(length(value)) AS max_length,
       first(value ORDER BY frequency DESC NULLS LAST, value) AS top_value,
       max(frequency) AS top_count
FROM header_columns LEFT JOIN counted USING (file_path, position) GROUP BY ALL
"""

LOAD_ORDERS_WITH_QUARANTINE = f"""
WITH {CELLS}
SELECT record_id, outcome, column_name, if(outcome = 'loaded', id, NULL) AS id,
       if(outcome = 'loaded', total, NULL) AS total
FROM ({validated_records_sql("file_path = 'manual/orders.csv'", layouts.ORDERS)})
"""

_DIFFERING = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in layouts.ORDERS.names
)

ORDERS_RELOAD_DIFF = f"""
WITH {CELLS},
latest AS (
    FROM ({validated_records_sql("file_path LIKE '%/orders.csv'", layouts.ORDERS)})
    QUALIFY row_number() OVER (PARTITION BY file_path, id ORDER BY record_id DESC) = 1
)
SELECT id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',', {_DIFFERING}) END AS changed_columns,
       o.total AS old_total, n.total AS new_total
FROM (FROM latest WHERE file_path = 'initial/orders.csv') o
FULL JOIN (FROM latest WHERE file_path = 'followup/orders.csv') n USING (id)
WHERE changed_columns IS DISTINCT FROM ''
"""

DISCOVER_KEY_LINKS = f"""
WITH {CELLS},
sets AS (
    SELECT file_path, column_name, list(DISTINCT value) FILTER (value IS NOT NULL) AS members,
           count(value) = count(*) AND 10 * count(DISTINCT value) >= 9 * count(*) AS is_parent
    FROM cells JOIN header_columns USING (file_path, position)
    WHERE starts_with(file_path, 'initial/') GROUP BY ALL
),
members AS (SELECT * EXCLUDE (members), len(members) AS size, unnest(members) AS value FROM sets),
links AS (
    SELECT c.file_path AS child_file, c.column_name AS child_column, p.file_path AS parent_file,
           p.column_name AS parent_column, c.size AS child_values, p.size AS parent_values,
           count(*) AS shared_values
    FROM members c JOIN members p USING (value)
    WHERE p.is_parent AND (c.file_path, c.column_name) <> (p.file_path, p.column_name) GROUP BY ALL
)
SELECT *, shared_values / (child_values + parent_values - shared_values) AS overlap,
       row_number() OVER (
           PARTITION BY child_file, child_column ORDER BY overlap DESC, parent_file, parent_column
       ) AS rank
FROM links WHERE 10 * shared_values >= 9 * child_values
"""
