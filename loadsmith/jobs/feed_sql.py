"""Shared SQL (DuckDB dialect) stating the feed rules, used by the SQL that checks each job.

``FEED_LINES_SQL`` is a common table expression ``feed`` over ``emp_lines``
with the columns every feed rule needs: the line without one trailing
carriage return, its fields (trailing empty fields dropped), the number of
empty fields, completeness, the load stamp and the text keys.
"""

FEED_LINES_SQL = """
feed_line AS (
    SELECT *,
           CASE WHEN value LIKE '%' || chr(13) THEN left(value, length(value) - 1) ELSE value END AS line
    FROM emp_lines
),
feed AS (
    SELECT *,
           len(fs) AS n_fields,
           len(list_filter(fs, lambda x: x = '')) AS n_empty,
           len(list_filter(fs, lambda x: x = '')) = 0 AS complete,
           split_part(file_path, '/', 2) AS load_stamp,
           nullif(fs[8], '') AS deptno,
           nullif(fs[5], '') AS hiredate
    FROM (
        SELECT *,
               CASE WHEN line = '' THEN ['']
                    WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS fs
        FROM feed_line
    )
)
"""

# Valid, typed feed lines and the current employee table, as the employee rules state them.
TYPED_FEED_SQL = (
    FEED_LINES_SQL
    + """,
typed AS (
    SELECT line_id, load_stamp, value, line, fs, n_fields,
           CASE WHEN regexp_full_match(trim(fs[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(fs[1]) AS INTEGER) END AS empno,
           nullif(fs[2], '') AS ename,
           nullif(fs[3], '') AS job,
           CASE WHEN regexp_full_match(trim(fs[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(fs[4]) AS INTEGER) END AS mgr,
           CASE WHEN regexp_full_match(fs[5], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN TRY_CAST(TRY_STRPTIME(fs[5], '%Y-%m-%d') AS DATE) END AS hiredate,
           CASE WHEN regexp_full_match(trim(fs[6]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(fs[6]) AS DECIMAL(7,2)) END AS sal,
           CASE WHEN regexp_full_match(trim(fs[7]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(trim(fs[7]) AS DECIMAL(7,2)) END AS comm,
           CASE WHEN regexp_full_match(trim(fs[8]), '[+-]?[0-9]+') THEN TRY_CAST(trim(fs[8]) AS INTEGER) END AS deptno,
           coalesce(fs[4], '') <> '' AS has_mgr,
           coalesce(fs[7], '') <> '' AS has_comm
    FROM feed
),
classified AS (
    SELECT *,
           CASE WHEN translate(line, ' ' || chr(9), '') = '' THEN 'blank'
                WHEN lower(fs[1]) = 'empno' THEN 'header'
                WHEN n_fields > 8 THEN 'too_many_fields'
                WHEN coalesce(fs[1], '') = '' OR coalesce(fs[2], '') = '' OR coalesce(fs[3], '') = ''
                  OR coalesce(fs[5], '') = '' OR coalesce(fs[6], '') = '' OR coalesce(fs[8], '') = ''
                  THEN 'missing_field'
                WHEN empno IS NULL OR (has_mgr AND mgr IS NULL) OR deptno IS NULL OR sal IS NULL
                  OR (has_comm AND comm IS NULL) OR hiredate IS NULL THEN 'bad_value'
           END AS reason
    FROM typed
),
valid AS (
    SELECT line_id, load_stamp, empno, ename, job, mgr, hiredate, sal, comm, deptno
    FROM classified WHERE reason IS NULL
),
current_emp AS (
    SELECT empno, ename, job, mgr, hiredate, sal, comm, deptno, load_stamp
    FROM (
        SELECT *, row_number() OVER (PARTITION BY empno ORDER BY load_stamp DESC, line_id DESC) AS rn
        FROM valid
    ) WHERE rn = 1
)
"""
)
