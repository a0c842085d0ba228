"""Reference SQL (DuckDB dialect) stating what the landing-file queries return."""

_RECORDS = r"""
drops AS (
  SELECT path, modification_time,
         CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY'
              THEN json_extract(content, '$[*]') END AS elems
  FROM landing_files WHERE contains(path, '/landing/json_drops/')
),
indexed AS (
  SELECT path, modification_time, elems, unnest(range(len(elems))) AS i FROM drops
),
records AS (
  SELECT path AS source_file, modification_time, CAST(i AS INTEGER) AS record_index,
         json_extract_string(elems[i + 1], '$.id') AS id,
         json_extract_string(elems[i + 1], '$.first_name') AS first_name,
         json_extract_string(elems[i + 1], '$.last_name') AS last_name,
         json_extract_string(elems[i + 1], '$.product') AS product,
         json_extract_string(elems[i + 1], '$.amount') AS amount,
         json_extract_string(elems[i + 1], '$.status') AS status,
         json_extract_string(elems[i + 1], '$.timestamp') AS "timestamp"
  FROM indexed
),
routed AS (
  SELECT *, CASE WHEN amount IS NULL THEN 'missing_amount'
                 WHEN amount = 'invalid_amount' THEN 'invalid_amount'
                 WHEN regexp_full_match(amount, '[0-9]+(\.[0-9]+)?') THEN 'valid_data'
                 ELSE 'unmatched' END AS route
  FROM records
)"""

ROUTE_RECORDS_SQL = f"WITH {_RECORDS} SELECT source_file, record_index, amount, route FROM routed"

TRIAGE_JSON_FILES_SQL = f"""WITH {_RECORDS}
SELECT source_file, record_index, id, first_name, last_name, product, amount, status,
       "timestamp", route FROM routed"""

JSON_RECORD_DEDUP_SQL = f"""WITH {_RECORDS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modification_time, source_file,
                                                        record_index) AS r
  FROM records WHERE id IS NOT NULL
)
SELECT id, source_file, record_index, amount FROM ranked WHERE r = 1
UNION ALL SELECT id, source_file, record_index, amount FROM records WHERE id IS NULL"""

_LINES = r"""
csv_files AS (
  SELECT path, string_split(regexp_replace(content, '\n$', ''), chr(10)) AS lines
  FROM landing_files WHERE contains(path, '/landing/csv_orders/')
),
csv_lines AS (
  SELECT path AS source_file, lines[1] AS header,
         CAST(unnest(range(1, len(lines))) AS INTEGER) AS line_no, lines FROM csv_files
),
fields AS (
  SELECT source_file, line_no, lines[line_no + 1] AS line, string_split(header, ',') AS h,
         string_split(lines[line_no + 1], ',') AS f
  FROM csv_lines
)"""


def _field(name: str) -> str:
    return (f"CASE WHEN list_position(h, '{name}') > 0 "
            f"THEN f[list_position(h, '{name}')] END")


REPAIR_TRANSACTIONS_SQL = f"""WITH {_LINES},
distinct_lines AS (SELECT DISTINCT source_file, line, h, f FROM fields),
parsed AS (
  SELECT source_file, {_field('transaction_id')} AS transaction_id,
         {_field('customer_id')} AS customer_id, {_field('amount')} AS amount_text,
         {_field('timestamp')} AS t, {_field('status')} AS status,
         len(f) < len(h) AS short_row
  FROM distinct_lines
)
SELECT source_file, transaction_id, customer_id,
       CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN TRY_CAST(amount_text AS DOUBLE) END AS amount,
       coalesce(try_strptime(t, '%Y-%m-%d %H:%M:%S'), try_strptime(t, '%d/%m/%Y %H:%M:%S'),
                CASE WHEN regexp_full_match(t, '[0-9]+')
                     THEN CAST(to_timestamp(CAST(t AS BIGINT)) AS TIMESTAMP) END) AS ts,
       status,
       coalesce(regexp_full_match(amount_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false)
         AS amount_ok,
       short_row, customer_id IS NULL OR customer_id = '' AS missing_customer
FROM parsed"""

RECORDS_TO_JSON_SQL = f"""WITH {_LINES},
pairs AS (
  SELECT source_file, line_no, unnest(range(len(h))) AS k, h, f FROM fields
)
SELECT source_file, line_no,
       '{{' || string_agg(to_json(h[k + 1]) || ':' || coalesce(to_json(f[k + 1]), 'null'), ','
                          ORDER BY k) || '}}' AS json
FROM pairs GROUP BY source_file, line_no"""

_SCORES = r"""
score_files AS (
  SELECT path, string_split(regexp_replace(content, '\n$', ''), chr(10)) AS lines
  FROM landing_files WHERE contains(path, '/landing/scores/')
),
score_lines AS (
  SELECT path, CAST(unnest(range(1, len(lines) + 1)) AS INTEGER) AS line_no, lines
  FROM score_files
),
split_ AS (
  SELECT path, line_no, string_split(lines[line_no], ',') AS p FROM score_lines
  WHERE trim(lines[line_no]) <> ''
),
raw AS (
  SELECT path, line_no, trim(p[2]) AS student_id, trim(p[1]) AS name,
         list_filter(list_transform(
             string_split_regex(coalesce(array_to_string(p[3:], ','), ''), '[,|]'),
             lambda g: trim(g)), lambda g: g <> '') AS g
  FROM split_
),
valid AS (
  SELECT * FROM raw
  WHERE coalesce(list_bool_and(list_transform(g, lambda x:
          regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL)), true)
),
scored AS (
  SELECT path, line_no, student_id, name, list_transform(g, lambda x: CAST(x AS INTEGER)) AS grades,
         CASE WHEN len(g) > 0 THEN list_avg(list_transform(g, lambda x: CAST(x AS INTEGER)))
              ELSE 0.0 END AS mean
  FROM valid
)"""

SCORE_STUDENTS_SQL = f"""WITH {_SCORES}
SELECT path, line_no, student_id, name, grades, round_even(mean, 2) AS average,
       mean >= 60 AS passed,
       coalesce(list_bool_and(list_transform(grades, lambda x: x BETWEEN 0 AND 100)), true)
         AS in_range
FROM scored"""

RANK_STUDENTS_SQL = f"""WITH {_SCORES}
SELECT CAST(row_number() OVER (ORDER BY mean DESC, student_id, path, line_no) AS BIGINT)
         AS position,
       student_id, round_even(mean, 2) AS average, avg(mean) OVER () AS class_average
FROM scored"""

EXTRACT_PRODUCTS_SQL = r"""
WITH pages AS (
  SELECT path, regexp_extract_all(content, '(?s)<article class="product_pod">(.*?)</article>', 1)
           AS cards
  FROM landing_files WHERE contains(path, '/landing/listings/')
),
cards AS (SELECT path, unnest(range(len(cards))) AS i, cards FROM pages)
SELECT path, CAST(i + 1 AS INTEGER) AS position,
       replace(replace(replace(replace(replace(
         regexp_extract(cards[i + 1], '<h3>\s*<a [^>]*title="([^"]*)"', 1),
         '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS name,
       TRY_CAST(NULLIF(regexp_extract(
         regexp_extract(cards[i + 1], '<p class="price_color">([^<]*)</p>', 1),
         '([0-9]+\.[0-9]+)', 1), '') AS DOUBLE) AS price
FROM cards"""


def _route_lines_sql() -> str:
    from lakeforge.plans.landing import LINE_ROUTES
    hits = ", ".join(f"CASE WHEN regexp_matches(line, '{p}') THEN '{n}' END" for n, p in LINE_ROUTES)
    return f"""
WITH files AS (
  SELECT path, string_split(regexp_replace(content, '\\n$', ''), chr(10)) AS lines
  FROM landing_files WHERE contains(path, '/landing/csv_orders/')
),
numbered AS (
  SELECT path AS source_file, CAST(unnest(range(1, len(lines) + 1)) AS INTEGER) AS line_no,
         lines FROM files
),
routed AS (
  SELECT source_file, line_no, lines[line_no] AS line,
         list_filter([{hits}], lambda x: x IS NOT NULL) AS names
  FROM numbered
)
SELECT source_file, line_no,
       unnest(CASE WHEN len(names) > 0 THEN names ELSE ['unmatched'] END) AS route, line
FROM routed"""


ROUTE_LINES_SQL = _route_lines_sql()

STREAM_TO_TOPIC_SQL = f"""WITH {_RECORDS}
SELECT source_file || ':' || CAST(record_index AS VARCHAR) AS key,
       to_json({{'source_file': source_file, 'record_index': record_index, 'id': id,
                'first_name': first_name, 'last_name': last_name, 'product': product,
                'amount': amount, 'status': status, 'timestamp': "timestamp"}}) AS value
FROM records"""
