-- uses: issued_lots, issued_bids, keyed_result_index
WITH RECURSIVE files AS (
    SELECT file_id, file_id[:-15] AS stem, metadata_key
    FROM (SELECT file_id FROM issued_lots UNION SELECT file_id FROM issued_bids UNION SELECT file_id
        FROM keyed_result_index)
    LEFT JOIN keyed_result_index USING (file_id)
), links AS (
    SELECT a.file_id AS here, b.file_id AS there FROM files a JOIN files b USING (stem)
    UNION SELECT a.file_id, b.file_id FROM files a JOIN files b USING (metadata_key)
), reached AS (
    SELECT here AS file_id, there FROM links
    UNION SELECT file_id, links.there FROM reached JOIN links ON here = reached.there
)
SELECT reached.file_id, min(there) AS group_id, count(*) AS group_files, count(DISTINCT stem) AS group_stems,
    count(DISTINCT metadata_key) AS group_keys
FROM reached JOIN files ON files.file_id = there
GROUP BY reached.file_id
