-- uses: filled_rows
SELECT site_id, doc_id,
       row_number() OVER (PARTITION BY site_id, doc_id ORDER BY table_no, row_no) AS seq,
       table_no, row_no, header,
       list_resize(cells, greatest(len(cells), len(header)), '') AS cells
FROM filled_rows
WHERE NOT (opens_table AND filled_rows.cells = header)
