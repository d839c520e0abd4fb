SELECT DISTINCT id AS job_id, trim(piece, ' ') AS skill_name
FROM (
    SELECT id, unnest(string_split(skills, ',')) AS piece
    FROM raw_jobs WHERE trim(skills, ' ') <> 'N/A'
)
WHERE trim(piece, ' ') <> ''
