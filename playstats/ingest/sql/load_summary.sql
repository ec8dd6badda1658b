-- Counts per table, from the steps "stored" and "offered", each of which lists table_name and a key as text.
SELECT table_name,
    (SELECT count(*) FROM stored s WHERE s.table_name = t.table_name) AS rows_before,
    (SELECT count(*) FROM offered o WHERE o.table_name = t.table_name) AS rows_offered,
    (SELECT count(*) FROM (FROM offered EXCEPT FROM stored) n WHERE n.table_name = t.table_name) AS rows_added,
    (SELECT count(*) FROM (FROM offered UNION FROM stored) a WHERE a.table_name = t.table_name) AS rows_after
FROM loaded_tables t
