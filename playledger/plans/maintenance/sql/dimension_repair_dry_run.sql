-- uses: repair_candidates, blank_rows
SELECT t.table_name,
       (SELECT count(*) FROM repair_candidates c WHERE c.table_name = t.table_name) AS candidates,
       count(row_id) AS holes, count(new_value) AS recoverable
FROM (VALUES ('dim_artist'), ('dim_track')) t (table_name) LEFT JOIN blank_rows USING (table_name)
GROUP BY t.table_name
