-- uses: room_reconcile
SELECT site_id, day, status, '课表不一致' AS subject,
       translate('校园' || published_rooms::VARCHAR || '；' || chr(10) || '文件' || ledger_rooms::VARCHAR,
                 '[]', '{}') AS body
FROM room_reconcile
WHERE status != 'match'
