SELECT 'duplicate_key' AS check_name, source, substr(record_id, 5) AS value, count(*) AS n_rows
FROM all_rows WHERE record_id LIKE 'key %' GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'orphan_member', source, member_id, count(*)
FROM talleres_rows ANTI JOIN registro_rows USING (member_id)
WHERE member_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'orphan_workshop', source, t.taller_entry_id, count(*)
FROM talleres_rows t ANTI JOIN calendario c ON CLEAN[c.taller_entry_id] = t.taller_entry_id
WHERE t.taller_entry_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'orphan_address', source, email, count(*)
FROM all_rows ANTI JOIN registro_rows USING (email)
WHERE email IS NOT NULL GROUP BY ALL
