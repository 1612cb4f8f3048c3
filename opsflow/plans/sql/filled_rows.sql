-- The distinct non-blank table rows, stripped, each with its document's header.
SELECT *,
       first(cells) OVER (PARTITION BY site_id, doc_id ORDER BY table_no, row_no) AS header,
       row_no = min(row_no) OVER (PARTITION BY site_id, doc_id, table_no) AS opens_table
FROM (
    SELECT DISTINCT site_id, doc_id, table_no, row_no,
           list_transform(cells, lambda cell: regexp_replace(
               coalesce(cell, ''), '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'
           )) AS cells
    FROM doc_rows
)
WHERE len(list_filter(cells, lambda cell: cell != '')) > 0
