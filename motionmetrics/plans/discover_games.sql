-- Landed games with their metadata and roster paths.
WITH g AS (
    SELECT regexp_extract(path, '^/landing/tracking/([^/]+)\.jsonl\.bz2$', 1) AS game_id, path AS tracking_path
    FROM file_listing
)
SELECT g.game_id, g.tracking_path,
       (SELECT max(path) FROM file_listing WHERE path = '/landing/metadata/' || g.game_id || '.json') AS metadata_path,
       coalesce((SELECT max(path) FROM file_listing WHERE path = '/landing/rosters/' || g.game_id || '.json'),
                (SELECT max(path) FROM file_listing WHERE path = '/landing/rosters/' || g.game_id || '_rosters.json'))
           AS roster_path
FROM g WHERE g.game_id <> '' AND NOT starts_with(g.game_id, '.')
