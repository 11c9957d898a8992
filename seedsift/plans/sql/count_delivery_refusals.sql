SELECT file_id, file_path, 'header ' || status AS reason, 1::BIGINT AS refusal_count
FROM (${check_file_headers})
WHERE status <> 'ok'
UNION ALL
SELECT file_id, file_path, if(field_count = 17, 'invalid label', 'wrong field count'), count(*)
FROM (${delivered_records})
WHERE field_count <> 17 OR ${repaired_label} NOT IN ${classes}
GROUP BY ALL
