"""DuckDB SQL equivalents of the queries in `workbooks` that do not require XLSX parsing."""

ARCHIVE_WORKBOOKS_SQL = """
with files as (select * replace (coalesce(content, ''::blob) as content) from workbooks)
select workbook_id, entity, file_path, saved_at, octet_length(content) as size, sha256(content) as sha256,
    1::bigint as intake,
    nullif(first(workbook_id) over (partition by entity, content order by saved_at, workbook_id), workbook_id)
        as resend_of
from files
"""
