"""DuckDB reference SQL for the queries in :mod:`stocktide.queries.market`."""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^";]*)'

_SPLIT_LINES = f"""
WITH split AS (
    SELECT file_name, line_no, line_text,
           regexp_full_match(line_text || ';', '(?:{_FIELD_PATTERN};)+') AS well_quoted,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ';', '{_FIELD_PATTERN};', 1)] AS fields,
           [nullif(nullif(f, ''), 'NA') FOR f IN fields] AS cells
    FROM market_reference_lines WHERE line_text <> ''
)"""

_INTEGER_PATTERN = "-?[0-9]{1,18}"
_NUMBER_PATTERN = "-?[0-9]+(,[0-9]+)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

MARKET_REFERENCE_INGEST = f"""{_SPLIT_LINES}
SELECT file_name, line_no, cells[1] AS store_id, cells[2] AS product_id,
       CASE WHEN regexp_full_match(cells[3], '{_DATE_PATTERN}') AND cells[3] >= '0001'
            THEN try_cast(cells[3] AS DATE) END AS observed_on,
       CASE WHEN regexp_full_match(cells[4], '{_NUMBER_PATTERN}')
            THEN replace(cells[4], ',', '.')::DOUBLE END AS market_price,
       CASE WHEN regexp_full_match(cells[5], '{_NUMBER_PATTERN}')
            THEN replace(cells[5], ',', '.')::DOUBLE END AS demand_index,
       CASE WHEN regexp_full_match(cells[6], '{_INTEGER_PATTERN}') THEN cells[6]::BIGINT END AS outlets,
       cells[7] AS note, 'market_api' AS _source, '10.0000/market.1' AS _doi
FROM split WHERE line_no <> 1 AND well_quoted AND len(fields) <= 7"""

MARKET_SET_ASIDE_LINES = f"""{_SPLIT_LINES}
SELECT file_name, line_no, line_text, if(well_quoted, 'TOO_MANY_FIELDS', 'STRAY_QUOTE') AS problem
FROM split WHERE line_no <> 1 AND (NOT well_quoted OR len(fields) > 7)"""

MARKET_TYPE_INFERENCE = f"""{_SPLIT_LINES},
header AS (
    SELECT file_name, len(fields) AS width, unnest(fields) AS column_name,
           generate_subscripts(fields, 1)::INT AS column_no
    FROM split WHERE line_no = 1 AND well_quoted
),
cell AS (
    SELECT h.file_name, column_no, column_name, d.line_no, d.cells[column_no] AS value
    FROM header h LEFT JOIN split d
      ON d.file_name = h.file_name AND d.line_no <> 1 AND d.well_quoted AND len(d.fields) <= width
)
SELECT file_name, column_no, column_name,
       count(value) AS value_count, count(line_no) - count(value) AS missing_count,
       CASE WHEN count(value) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(value, '{_INTEGER_PATTERN}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '{_NUMBER_PATTERN}')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cell GROUP BY ALL"""

MARKET_INFERRED_LOAD = f"""{_SPLIT_LINES},
header AS (
    SELECT file_name, fields AS names FROM split
    WHERE line_no = 1 AND well_quoted AND NOT list_contains(fields, '')
      AND len(list_distinct(fields)) = len(fields)
),
cell AS (
    SELECT file_name, line_no, column_name, cells[list_position(names, column_name)] AS value
    FROM split JOIN header USING (file_name),
         (SELECT DISTINCT unnest(names) AS column_name FROM header)
    WHERE line_no <> 1 AND well_quoted AND len(fields) <= len(names)
),
types AS (
    SELECT column_name,
           CASE WHEN count(value) = 0 THEN 'double'
                WHEN bool_and(regexp_full_match(value, '{_INTEGER_PATTERN}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '{_NUMBER_PATTERN}')) THEN 'double'
                ELSE 'string' END AS stored_type
    FROM cell GROUP BY ALL
)
SELECT file_name, line_no, column_name, stored_type,
       CASE stored_type WHEN 'bigint' THEN value::BIGINT END AS bigint_value,
       CASE stored_type WHEN 'double' THEN replace(value, ',', '.')::DOUBLE END AS double_value,
       CASE stored_type WHEN 'string' THEN value END AS string_value,
       'market_api' AS _source, '10.0000/market.1' AS _doi
FROM cell JOIN types USING (column_name)"""
